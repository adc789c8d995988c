WITH logins AS (
    SELECT actor_login AS login FROM stored_events UNION SELECT pr_author_login FROM stored_events
),
requests AS (
    SELECT * FROM stored_events WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
)
SELECT login,
       (SELECT count(*) FROM stored_events WHERE actor_login = login) AS event_count,
       (SELECT count(*) FROM stored_events
        WHERE actor_login = login AND event_type = 'PushEvent') AS pushes,
       (SELECT max(created_at) FROM stored_events WHERE actor_login = login) AS last_active,
       (SELECT count(DISTINCT (repo_id, pr_number)) FROM requests
        WHERE pr_author_login = login) AS prs_authored,
       (SELECT count(DISTINCT (repo_id, pr_number)) FROM requests
        WHERE pr_author_login = login AND pr_merged) AS prs_merged,
       (SELECT pr_language FROM requests
        WHERE pr_author_login = login AND pr_merged AND pr_language IS NOT NULL
        GROUP BY pr_language ORDER BY count(*) DESC, pr_language LIMIT 1) AS top_language,
       (SELECT count(*) FROM push_commits WHERE pusher_login = login) AS commits_pushed,
       (SELECT count(DISTINCT repo_id) FROM actor_repo_contributions
        WHERE actor_login = login) AS repos_contributed
FROM logins
WHERE login <> ''
