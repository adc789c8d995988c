arrivals AS ({{shared/arrivals}}),
{{shared/extraction}}
