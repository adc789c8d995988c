SELECT * EXCLUDE (repo_id)
FROM ({{popular_repos}}) JOIN ({{funnel_counts}}) USING (repo_id)
ORDER BY total_stars DESC, repo_name, repo_id
