SELECT * FROM ({{star_to_fork}}) LEFT JOIN ({{fork_to_pr}}) USING (repo_id, actor_login, forked_at)
