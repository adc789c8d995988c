-- One row per commit credited to its email's likely login, and per authored pull request.
SELECT likely_login AS actor_login, repo_id, pushed_at AS happened_at, repo_name
FROM push_commits JOIN ({{author_login_matching}}) ON email = lower(trim(author_email, ' '))
WHERE NOT forced AND pusher_login <> ''
UNION ALL
SELECT pr_author_login, repo_id, max(created_at), last(repo_name ORDER BY created_at, repo_name)
FROM stored_events
WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL AND pr_author_login <> ''
GROUP BY pr_author_login, repo_id, pr_number
