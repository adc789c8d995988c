SELECT actor_login, count(DISTINCT repo_id) AS repos
FROM actor_repo_contributions
WHERE NOT {{shared/is_bot}}
GROUP BY actor_login
ORDER BY repos DESC, actor_login
