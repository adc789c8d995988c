WITH arrivals AS (
    SELECT event_id AS arrival_no, event_id, event_type, created_at, actor_login, actor_id, repo_id,
           repo_name, doc
    FROM ({{shared/events}})
),
{{shared/extraction}}
SELECT 'missing_funnel_row' AS problem, arrival_no AS event_id
FROM offered_steps ANTI JOIN funnel_events USING (actor_login, repo_id, event_type, occurred_at)
UNION
SELECT 'missing_author_edge', event_id
FROM stored_events AS event ANTI JOIN actor_repo_contributions AS edge
  ON edge.actor_login = pr_author_login AND edge.repo_id = event.repo_id
 AND contribution_type = 'pr_author'
WHERE event_type = 'PullRequestEvent' AND pr_author_login IS NOT NULL
UNION
SELECT 'missing_commits', event_id FROM offered_commits ANTI JOIN push_commits USING (event_id)
UNION
SELECT 'missing_pusher_edge', event_id
FROM push_commits AS pushed ANTI JOIN actor_repo_contributions AS edge
  ON edge.actor_login = pusher_login AND edge.repo_id = pushed.repo_id
 AND contribution_type = 'commit_author'
WHERE pusher_login <> ''
UNION
SELECT 'orphan_commits', event_id FROM push_commits ANTI JOIN stored_events USING (event_id)
UNION
SELECT 'repeated_commits', event_id FROM push_commits
WHERE sha IS NULL
GROUP BY event_id, author_name, author_email
HAVING count(*) > 1
