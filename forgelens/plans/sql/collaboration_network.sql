SELECT actor_login AS actor, distance, list_sort(list(DISTINCT repo_name)) AS connecting_repos
FROM ({{all_hops}})
GROUP BY ALL
ORDER BY distance, actor
