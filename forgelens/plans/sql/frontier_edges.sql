SELECT * FROM actor_repo_contributions SEMI JOIN ({{first_hop}}) USING (actor_login)
