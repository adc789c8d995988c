SELECT repo_id, actor_login,
       CASE WHEN event_type = 'WatchEvent' THEN occurred_at END AS starred_at,
       CASE WHEN event_type = 'ForkEvent' THEN occurred_at END AS forked_at,
       CASE WHEN event_type = 'PullRequestEvent' AND pr_action = 'opened' THEN occurred_at END
           AS pr_at
FROM funnel_events
WHERE coalesce(starred_at, forked_at, pr_at) IS NOT NULL
