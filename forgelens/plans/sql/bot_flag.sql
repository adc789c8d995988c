WITH logins AS (
    SELECT actor_login, count(*) AS event_count
    FROM ({{shared/first_arrivals}})
    GROUP BY actor_login
)
SELECT actor_login, count(pattern) > 0 AS is_bot, arg_min(pattern, place) AS matched_pattern,
       event_count
FROM logins LEFT JOIN ({{shared/bot_patterns}}) ON contains(lower(actor_login), pattern)
GROUP BY actor_login, event_count
