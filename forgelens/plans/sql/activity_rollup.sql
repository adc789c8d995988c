SELECT created_at::DATE AS activity_day, event_type, is_bot, count(*) AS event_count,
       count(DISTINCT nullif(actor_login, '')) AS actors, count(DISTINCT repo_id) AS repos
FROM stored_events
GROUP BY CUBE (activity_day, event_type, is_bot)
HAVING event_count > 0
