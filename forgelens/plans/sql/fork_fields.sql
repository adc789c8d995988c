SELECT event_id, repo_id, fork_forkee_repo_id
FROM ({{normalize_events}})
WHERE event_type = 'ForkEvent'
