SELECT actor_login, bool_or(is_bot) AS flagged
FROM stored_events
WHERE actor_login <> ''
GROUP BY ALL
HAVING count(*) >= 5
