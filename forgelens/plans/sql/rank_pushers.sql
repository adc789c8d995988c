SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY push_count DESC, pusher_login)
              AS pusher_rank
FROM ({{pusher_push_counts}})
QUALIFY pusher_rank <= 5
