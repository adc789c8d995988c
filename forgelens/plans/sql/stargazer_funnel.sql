WITH from_stars AS (
    SELECT repo_id, count(DISTINCT actor_login) AS stargazers,
           count(DISTINCT actor_login) FILTER (forked_at IS NOT NULL) AS stargazers_forked
    FROM ({{star_to_fork}}) WHERE actor_login <> '' GROUP BY ALL
),
from_forks AS (
    SELECT repo_id, count(DISTINCT actor_login) AS forked,
           count(DISTINCT actor_login) FILTER (pr_at IS NOT NULL) AS opened
    FROM ({{fork_to_pr}}) WHERE actor_login <> '' GROUP BY ALL
)
SELECT from_stars.*, stargazers_forked / stargazers AS fork_rate,
       coalesce(forked, 0) AS forkers, coalesce(opened, 0) AS forkers_opened,
       opened / forked AS pr_rate
FROM from_stars LEFT JOIN from_forks USING (repo_id)
