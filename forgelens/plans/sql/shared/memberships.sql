SELECT DISTINCT actor_login, repo_id FROM actor_repo_contributions
