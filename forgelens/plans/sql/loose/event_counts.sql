SELECT 'actor' AS dimension, actor_login AS hitter, count(*) AS events
FROM stored_events
GROUP BY ALL
UNION ALL
SELECT 'repo', repo_id::VARCHAR, count(*) FROM stored_events GROUP BY ALL
