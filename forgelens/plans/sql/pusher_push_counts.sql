SELECT repo_id, pusher_login, count(DISTINCT event_id) AS push_count FROM push_commits GROUP BY ALL
