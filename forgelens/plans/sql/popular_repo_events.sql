SELECT * FROM funnel_events SEMI JOIN ({{popular_repos}}) USING (repo_id)
