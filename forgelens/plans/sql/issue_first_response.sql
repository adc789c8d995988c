WITH numbered AS (
    SELECT * FROM stored_events JOIN ({{promote_payload_columns}}) USING (event_id, event_type)
    WHERE issue_number IS NOT NULL
),
issues AS (
    SELECT repo_id, issue_number, created_at AS opened_at, actor_login AS opened_by
    FROM numbered
    WHERE event_type = 'IssuesEvent' AND payload_action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_id, issue_number ORDER BY created_at, event_id) = 1
)
SELECT issues.*, first(actor_login ORDER BY created_at, event_id) AS responder,
       min(epoch_us(created_at) - epoch_us(opened_at)) // 1000000 AS response_seconds
FROM issues
LEFT JOIN numbered AS reply
  ON reply.repo_id = issues.repo_id AND reply.issue_number = issues.issue_number
 AND event_type = 'IssueCommentEvent' AND created_at >= opened_at
 AND NOT is_bot AND actor_login NOT IN ('', opened_by)
GROUP BY ALL
