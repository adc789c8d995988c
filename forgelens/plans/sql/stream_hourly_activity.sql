SELECT date_trunc('hour', created_at) AS hour_start, event_type, count(*) AS event_count,
       count(*) FILTER (created_at < source_hour) AS late_events,
       max(source_hour) AS last_source_hour
FROM ({{shared/first_arrivals}})
GROUP BY ALL
