SELECT repo_id, repo_name, count(*) FILTER (event_type = 'WatchEvent') AS total_stars
FROM funnel_events
GROUP BY ALL
HAVING total_stars >= 500
