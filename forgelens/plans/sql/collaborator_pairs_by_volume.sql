WITH work AS (
    SELECT actor_login, repo_id FROM stored_events WHERE event_type = 'PushEvent'
    UNION ALL
    SELECT pr_author_login, repo_id FROM stored_events
    WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
    GROUP BY pr_author_login, repo_id, pr_number
),
volumes AS (
    SELECT actor_login, repo_id, count(*) AS volume FROM work
    WHERE actor_login <> '' AND NOT {{shared/is_bot}}
    GROUP BY ALL
)
SELECT one.actor_login AS actor_a, other.actor_login AS actor_b, count(*) AS shared_repos,
       sum(one.volume)::BIGINT AS volume_a, sum(other.volume)::BIGINT AS volume_b,
       volume_a + volume_b AS combined_volume
FROM volumes AS one JOIN volumes AS other USING (repo_id)
WHERE actor_a < actor_b
GROUP BY actor_a, actor_b
HAVING shared_repos >= 3
