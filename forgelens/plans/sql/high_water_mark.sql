WITH grid AS (
    SELECT feed_id, sim_hour, filename,
           (feed_id, sim_hour) IN (
               SELECT (feed_id, sim_hour) FROM loaded_files WHERE status = 'done') AS loaded
    FROM (SELECT DISTINCT feed_id FROM loaded_files), ({{shared/window_hours}})
),
runs AS (
    SELECT *, bool_and(loaded) OVER (PARTITION BY feed_id ORDER BY sim_hour) AS unbroken FROM grid
)
SELECT feed_id, max(sim_hour) FILTER (unbroken) AS mark,
       arg_min(filename, sim_hour) FILTER (NOT loaded) AS next_filename,
       count(*) FILTER (loaded AND NOT unbroken) AS hours_beyond_gap
FROM runs
GROUP BY feed_id
