WITH stages AS ({{funnel_stages}})
SELECT repo_id, actor_login, starred_at,
       (SELECT min(later.forked_at) FROM stages AS later
        WHERE later.repo_id = star.repo_id AND later.actor_login = star.actor_login
          AND epoch(later.forked_at - star.starred_at) BETWEEN 0 AND 48 * 3600) AS forked_at
FROM stages AS star
WHERE starred_at IS NOT NULL
