WITH counts AS (
    SELECT lower(trim(author_email, ' ')) AS email, pusher_login, count(*) AS commits
    FROM push_commits
    WHERE NOT forced AND pusher_login <> '' AND email <> ''
    GROUP BY ALL
)
SELECT email, sum(commits)::BIGINT AS commit_count, count(*) AS pushers,
       first(pusher_login ORDER BY commits DESC, pusher_login) AS likely_login,
       max(commits) / sum(commits) AS confidence
FROM counts
GROUP BY email
