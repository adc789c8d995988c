SELECT repo_id, actor_login, star.starred_at, fork.forked_at,
       (epoch_us(fork.forked_at) - epoch_us(star.starred_at)) // 1000000 AS seconds_to_fork
FROM ({{funnel_stages}}) AS star JOIN ({{funnel_stages}}) AS fork USING (repo_id, actor_login)
WHERE epoch(fork.forked_at - star.starred_at) BETWEEN 0 AND 48 * 3600
