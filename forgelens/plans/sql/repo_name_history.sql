WITH marked AS (
    SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER (
                  PARTITION BY repo_id ORDER BY created_at, event_id) AS renamed
    FROM stored_events
),
numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY repo_id ORDER BY created_at, event_id)
                  AS period_no
    FROM marked
)
SELECT repo_id, period_no, repo_name, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY repo_id ORDER BY period_no) AS valid_to,
       count(*) AS event_count
FROM numbered
GROUP BY repo_id, period_no, repo_name
