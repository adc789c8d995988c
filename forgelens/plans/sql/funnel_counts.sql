WITH counts AS (
    SELECT repo_id, count(*) AS starred, count(forked_at) AS forked, count(pr_at) AS opened
    FROM ({{star_conversions}})
    GROUP BY ALL
)
SELECT repo_id, starred AS total_stargazers, forked AS forked_within_2d,
       ((20000 * forked + starred) // (2 * starred) * 0.01)::DECIMAL(5, 2) AS pct_starred_to_fork,
       opened AS pr_within_5d_of_fork,
       ((20000 * opened + forked) // nullif(2 * forked, 0) * 0.01)::DECIMAL(5, 2) AS pct_fork_to_pr
FROM counts
