SELECT event_id, repo_id, pr_number, created_at, pr_author_login AS actor, pr_language AS language
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_merged AND NOT is_bot
  AND actor IS NOT NULL AND language IS NOT NULL
