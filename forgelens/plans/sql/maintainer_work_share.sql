WITH merges AS (SELECT * FROM stored_events WHERE event_type = 'PullRequestEvent' AND pr_merged),
maintainers AS (
    SELECT DISTINCT repo_id, actor_login AS maintainer FROM merges
    WHERE NOT is_bot AND actor_login <> ''
)
SELECT repo_id, maintainer,
       count(*) FILTER (actor_login = maintainer) AS merges,
       count(*) FILTER (pr_author_login = maintainer) AS authored_merges,
       count(*) FILTER (actor_login = maintainer AND pr_author_login = maintainer) AS self_merges,
       authored_merges / count(*) AS authored_share,
       (SELECT avg((push.actor_login = maintainer)::INTEGER) FROM stored_events AS push
        WHERE push.repo_id = maintainers.repo_id AND push.event_type = 'PushEvent') AS push_share
FROM maintainers JOIN merges USING (repo_id)
GROUP BY maintainers.repo_id, maintainer
