SELECT event_type, created_at::DATE AS activity_day, count(*) AS row_count,
       count(DISTINCT repo_id) AS repos, min(created_at) AS first_at, max(created_at) AS last_at
FROM stored_events
GROUP BY ALL
