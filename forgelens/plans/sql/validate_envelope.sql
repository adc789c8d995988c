SELECT line_id, CASE WHEN reject_reason IS NULL THEN event ->> '$.id' END AS event_id, reject_reason
FROM ({{shared/checked_lines}})
