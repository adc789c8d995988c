SELECT repo_id, pr_number,
       CASE WHEN pr_action <> 'closed' THEN 'open' WHEN pr_merged THEN 'merged' ELSE 'closed' END
           AS state,
       created_at AS changed_at, actor_login AS changed_by,
       count(*) OVER (PARTITION BY repo_id, pr_number) AS event_count
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
  AND pr_action IN ('opened', 'reopened', 'closed')
QUALIFY row_number() OVER (
    PARTITION BY repo_id, pr_number
    ORDER BY created_at DESC, pr_action = 'closed' DESC, event_id DESC) = 1
