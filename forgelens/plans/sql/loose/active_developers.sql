WITH named AS (SELECT *, created_at::DATE AS day FROM stored_events WHERE actor_login <> '')
SELECT event_type, day AS activity_day, count(*) AS event_count,
       count(DISTINCT actor_login) AS daily_actors,
       (SELECT count(DISTINCT actor_login) FROM named AS earlier
        WHERE earlier.event_type = named.event_type AND earlier.day <= named.day) AS actors_to_date
FROM named
GROUP BY event_type, day
