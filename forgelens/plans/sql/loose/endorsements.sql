SELECT actor_login, pr_author_login
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_merged
  AND actor_login <> '' AND pr_author_login NOT IN ('', actor_login)
