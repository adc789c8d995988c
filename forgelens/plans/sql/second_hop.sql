WITH strangers AS (
    SELECT * FROM ({{shared/memberships}})
    ANTI JOIN ({{first_hop}}) USING (actor_login)
    ANTI JOIN ({{shared/seed}}) USING (actor_login)
)
SELECT DISTINCT strangers.actor_login, repo_id, repo_name, 2 AS distance
FROM strangers JOIN ({{frontier_edges}}) USING (repo_id)
