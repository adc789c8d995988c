WITH requests AS (
    SELECT first(pr_language ORDER BY created_at, event_id) FILTER (pr_merged) AS language,
           (min(epoch_us(created_at)) FILTER (pr_merged)
            - min(epoch_us(created_at)) FILTER (pr_action = 'opened')) / 1e6 AS seconds
    FROM stored_events
    WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
    GROUP BY repo_id, pr_number
)
SELECT language, list(seconds ORDER BY seconds) AS durations
FROM requests
WHERE language IS NOT NULL AND seconds >= 0
GROUP BY language
ORDER BY language
