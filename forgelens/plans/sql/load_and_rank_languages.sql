WITH arrivals AS ({{shared/line_arrivals}}),
{{shared/extraction}},
counts AS (
    SELECT pr_author_login AS actor, pr_language AS language, count(*) AS merge_count,
           count(*) FILTER (is_new) AS new_merges
    FROM (SELECT *, true AS is_new FROM new_events
          UNION ALL BY NAME
          SELECT *, false AS is_new FROM stored_events)
    WHERE event_type = 'PullRequestEvent' AND pr_merged AND NOT is_bot
      AND pr_author_login IS NOT NULL AND pr_language IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts
QUALIFY sum(merge_count) OVER (PARTITION BY actor) >= 10
    AND row_number() OVER (PARTITION BY actor ORDER BY merge_count DESC, language) <= 3
