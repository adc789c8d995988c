SELECT * FROM ({{pair_stats}})
ORDER BY shared_repos DESC, combined_contributions DESC, actor_a, actor_b
LIMIT 10
