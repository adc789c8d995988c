SELECT repo_id, repo_name, count(*) AS pr_count
FROM stored_events
WHERE event_type = 'PullRequestEvent'
GROUP BY ALL
