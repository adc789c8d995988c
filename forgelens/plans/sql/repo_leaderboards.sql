SELECT repo_id, place::INTEGER AS place, author_name, author_email, commit_count, pusher_login,
       push_count
FROM (SELECT *, commit_author_rank AS place FROM ({{rank_authors}}))
FULL JOIN (SELECT *, pusher_rank AS place FROM ({{rank_pushers}})) USING (repo_id, place)
