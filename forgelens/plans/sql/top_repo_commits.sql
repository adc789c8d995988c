SELECT repo_id, push_commits.* EXCLUDE (repo_id)
FROM push_commits JOIN ({{top_repos}}) USING (repo_id)
