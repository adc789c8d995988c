WITH credits AS (
    SELECT actor_login, repo_id, count(*) AS contributions FROM ({{shared/credits}}) GROUP BY ALL
)
SELECT one.actor_login AS actor_a, other.actor_login AS actor_b, count(*) AS shared_repos,
       sum(one.contributions + other.contributions)::BIGINT AS combined_contributions
FROM credits AS one JOIN credits AS other USING (repo_id)
WHERE actor_a < actor_b
GROUP BY actor_a, actor_b
HAVING shared_repos >= 3
ORDER BY shared_repos DESC, combined_contributions DESC, actor_a, actor_b
LIMIT 10
