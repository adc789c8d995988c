SELECT repo_id, pr_number, count(*) FILTER (pr_merged) > 0 AS was_merged,
       min(created_at) FILTER (pr_action = 'opened') >= '2024-01-19' AS held_out
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
GROUP BY repo_id, pr_number
HAVING bool_or(pr_action = 'opened') AND bool_or(pr_action = 'closed')
