SELECT DISTINCT actor_login, repo_id
FROM actor_repo_contributions
WHERE first_contributed < '2024-01-19'
