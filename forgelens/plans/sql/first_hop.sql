SELECT DISTINCT reached.actor_login, repo_id, nearer.repo_name, 1 AS distance
FROM actor_repo_contributions AS nearer JOIN ({{shared/memberships}}) AS reached USING (repo_id)
WHERE nearer.actor_login = ({{shared/seed}}) AND reached.actor_login <> nearer.actor_login
