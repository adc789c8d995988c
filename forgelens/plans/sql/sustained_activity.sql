WITH acts AS (
    SELECT actor_login, created_at::DATE AS day,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order AS gap,
           count(*) OVER (PARTITION BY actor_login, date_trunc('hour', created_at)) AS in_hour,
           day - (dense_rank() OVER (PARTITION BY actor_login ORDER BY day))::INTEGER AS streak
    FROM stored_events
    WHERE NOT is_bot AND actor_login <> ''
      AND (event_type = 'PushEvent' OR (event_type = 'PullRequestEvent' AND pr_action = 'opened'))
    WINDOW in_order AS (PARTITION BY actor_login ORDER BY created_at)
),
streaks AS (SELECT *, count(DISTINCT day) OVER (PARTITION BY actor_login, streak) AS days FROM acts)
SELECT actor_login, count(*) AS contributions, count(DISTINCT day) AS active_days,
       max(days) AS longest_streak_days, max(gap) // 1000000 AS longest_gap_seconds,
       max(in_hour) / count(*) AS busiest_hour_share
FROM streaks
GROUP BY actor_login
