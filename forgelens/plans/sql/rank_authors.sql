SELECT *, row_number() OVER (
              PARTITION BY repo_id ORDER BY commit_count DESC, author_name, author_email NULLS LAST
          ) AS commit_author_rank
FROM ({{author_commit_counts}})
QUALIFY commit_author_rank <= 5
