WITH listed AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS entries FROM ({{top_repos}}))
SELECT * EXCLUDE (repo_id, entries) REPLACE (commit_count * entries AS commit_count)
FROM listed
LEFT JOIN ({{rank_authors}}) USING (repo_id)
LEFT JOIN ({{rank_pushers}}) USING (repo_id)
ORDER BY pr_count DESC, repo_name, commit_author_rank, pusher_rank, repo_id
