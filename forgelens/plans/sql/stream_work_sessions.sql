WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at)
                  AS pause
    FROM ({{shared/first_arrivals}})
    WHERE actor_login <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
                  PARTITION BY actor_login ORDER BY created_at) AS session_no
    FROM paused
)
SELECT actor_login, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'PushEvent') AS pushes
FROM numbered
GROUP BY actor_login, session_no
