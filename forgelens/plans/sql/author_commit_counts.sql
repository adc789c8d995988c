SELECT repo_id, author_name, author_email, count(*) AS commit_count
FROM ({{attributable_commits}})
GROUP BY ALL
