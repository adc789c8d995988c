WITH due AS (
    SELECT *, date_diff('hour', sim_hour, TIMESTAMPTZ '2024-01-20 18:00:00+00') - 1 AS overdue_hours
    FROM (SELECT feed_id FROM loaded_files UNION SELECT feed_id FROM file_fetches),
         ({{shared/window_hours}})
    WHERE overdue_hours >= 0
)
SELECT feed_id, sim_hour, due.filename, count(status) > 0 AS attempted, overdue_hours
FROM due LEFT JOIN loaded_files USING (feed_id, sim_hour)
GROUP BY feed_id, sim_hour, due.filename, overdue_hours
HAVING count(*) FILTER (status = 'done') = 0
