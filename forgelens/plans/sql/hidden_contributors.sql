WITH commits AS (
    SELECT *, lower(trim(author_email, ' ')) AS email,
           [nullif(regexp_replace(lower(name), '[^\pL\pN]', '', 'g'), '')
            FOR name IN [pusher_login, split_part(email, '@', 1), author_name]] AS handles
    FROM push_commits
    WHERE NOT forced AND email <> ''
),
pushed AS (
    SELECT email, pusher_login AS actor_login, count(*) AS commits,
           bool_or(handles[1] IN (handles[2], handles[3])) AS resembles,
           count(DISTINCT repo_id) AS repos
    FROM commits WHERE pusher_login <> ''
    GROUP BY ALL
),
owners AS (
    SELECT * FROM pushed
    QUALIFY resembles OR (
        repos > 1 AND commits / sum(commits) OVER (PARTITION BY email) >= 0.6
        AND row_number() OVER (PARTITION BY actor_login ORDER BY commits DESC, email) = 1)
),
active AS (
    SELECT actor_login, repo_id FROM actor_repo_contributions
    UNION SELECT pusher_login, repo_id FROM push_commits
    UNION SELECT actor_login, repo_id FROM stored_events WHERE event_type = 'PushEvent'
    UNION SELECT pr_author_login, repo_id FROM stored_events WHERE event_type = 'PullRequestEvent'
),
written AS (
    SELECT email, repo_id, handles[2] AS handle, count(*) AS commit_count,
           min(pushed_at) AS first_pushed_at
    FROM commits
    GROUP BY ALL
)
SELECT email, repo_id,
       (SELECT first(actor_login ORDER BY commits DESC, actor_login) FROM owners
        WHERE owners.email = written.email) AS actor_login,
       commit_count, first_pushed_at
FROM written
ANTI JOIN (FROM owners JOIN active USING (actor_login)) USING (email, repo_id)
ANTI JOIN (SELECT repo_id, regexp_replace(lower(actor_login), '[^\pL\pN]', '', 'g') AS handle
           FROM active) USING (handle, repo_id)
