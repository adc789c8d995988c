SELECT event_id, arrival_no, source_hour FROM ({{shared/first_arrivals}})
