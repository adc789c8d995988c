SELECT * FROM ({{repo_pr_counts}}) ORDER BY pr_count DESC, repo_id, repo_name LIMIT 50
