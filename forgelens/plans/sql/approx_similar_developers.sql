WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY actor_login) AS size
    FROM ({{shared/memberships}})
    QUALIFY size >= 3
)
SELECT one.actor_login AS actor_a, other.actor_login AS actor_b,
       count(*) / (one.size + other.size - count(*)) AS jaccard
FROM sets AS one JOIN sets AS other USING (repo_id)
WHERE actor_a < actor_b
GROUP BY actor_a, actor_b, one.size, other.size
HAVING jaccard >= 0.5
