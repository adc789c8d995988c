WITH arrivals AS ({{shared/line_arrivals}}),
{{shared/extraction}},
dated (table_name, instant) AS (
    SELECT 'events', created_at FROM first_events
    UNION ALL SELECT 'commits', pushed_at FROM first_commits
    UNION ALL SELECT 'contributions', first_contributed FROM first_edges
    UNION ALL SELECT 'funnel', occurred_at FROM first_steps
)
SELECT table_name, instant::DATE AS activity_day, count(*) AS row_count FROM dated GROUP BY ALL
