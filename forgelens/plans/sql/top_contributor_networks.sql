WITH neighbours AS (
    SELECT DISTINCT one.actor_login, other.actor_login AS neighbour
    FROM ({{shared/memberships}}) AS one JOIN ({{shared/memberships}}) AS other USING (repo_id)
)
-- Everyone is their own neighbour here, so each count includes the nearer logins.
SELECT seed.actor_login AS seed_actor, repos,
       count(DISTINCT near.neighbour) - 1 AS first_hop,
       count(DISTINCT far.neighbour) - count(DISTINCT near.neighbour) AS second_hop
FROM ({{shared/top_contributors}} LIMIT 100) AS seed
JOIN neighbours AS near ON near.actor_login = seed.actor_login
JOIN neighbours AS far ON far.actor_login = near.neighbour
GROUP BY ALL
