SELECT event_id, pr_number, pr_author_login, pr_action, pr_merged, pr_language, pr_base_repo_id
FROM ({{normalize_events}})
WHERE event_type = 'PullRequestEvent'
