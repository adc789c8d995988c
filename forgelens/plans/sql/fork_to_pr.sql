WITH stages AS ({{funnel_stages}})
SELECT repo_id, actor_login, forked_at,
       (SELECT min(later.pr_at) FROM stages AS later
        WHERE later.repo_id = fork.repo_id AND later.actor_login = fork.actor_login
          AND epoch(later.pr_at - fork.forked_at) BETWEEN 0 AND 120 * 3600) AS pr_at
FROM stages AS fork
WHERE forked_at IS NOT NULL
