SELECT * FROM ({{shared/arrivals}})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
