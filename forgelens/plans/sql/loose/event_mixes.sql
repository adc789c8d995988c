SELECT actor_login, count(*) AS event_count,
       [count(*) FILTER (event_type = 'PushEvent'),
        count(*) FILTER (event_type = 'PullRequestEvent'),
        count(*) FILTER (event_type = 'PullRequestReviewEvent'),
        count(*) FILTER (event_type IN ('IssuesEvent', 'IssueCommentEvent')),
        count(*) FILTER (event_type IN ('WatchEvent', 'ForkEvent'))] AS events_by_kind
FROM stored_events
WHERE NOT is_bot AND actor_login <> ''
GROUP BY actor_login
HAVING event_count >= 5
ORDER BY actor_login
