SELECT repo_id, pr_number,
       first(pr_author_login ORDER BY created_at, event_id) FILTER (pr_author_login IS NOT NULL)
           AS author,
       min(created_at) FILTER (pr_action = 'opened') AS opened_at,
       min(created_at) FILTER (pr_merged) AS merged_at,
       first(actor_login ORDER BY created_at, event_id) FILTER (pr_merged) AS merged_by,
       count(*) FILTER (pr_action = 'reopened') AS reopenings,
       CASE WHEN merged_at >= opened_at THEN (epoch_us(merged_at) - epoch_us(opened_at)) // 1000000
       END AS seconds_to_merge
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
GROUP BY repo_id, pr_number
