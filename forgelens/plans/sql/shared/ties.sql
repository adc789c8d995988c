-- Frequent collaborators, in both directions.
SELECT actor_a AS actor_login, actor_b AS partner, shared_repos FROM ({{pair_stats}})
UNION ALL
SELECT actor_b, actor_a, shared_repos FROM ({{pair_stats}})
