SELECT source_hour, count(*) AS line_count,
       count(*) FILTER (reject_reason = 'json') AS json_errors,
       count(*) FILTER (reject_reason = 'validation') AS validation_errors
FROM ({{shared/checked_lines}})
GROUP BY source_hour
