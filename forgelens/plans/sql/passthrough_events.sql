SELECT event_id, event_type, created_at, actor_login, actor_id, is_bot, repo_id, repo_name
FROM ({{normalize_events}})
WHERE event_type IN ({{shared/known_types}}) AND event_type NOT IN ('PullRequestEvent', 'ForkEvent')
