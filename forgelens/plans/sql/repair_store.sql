WITH arrivals AS (
    SELECT row_number() OVER (ORDER BY created_at, event_id) AS arrival_no, event_id, event_type,
           created_at, actor_id, actor_login, repo_id, repo_name,
           try_cast(raw_payload AS JSON) AS doc
    FROM stored_events
),
{{shared/extraction}},
without_sha AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, author_name, author_email, is_stored
                                 ORDER BY serial) AS number,
           count_if(is_stored) OVER same_author AS held, count_if(NOT is_stored) OVER same_author AS due
    FROM (SELECT event_id, author_name, author_email, repo_id, commit_id AS serial, true AS is_stored
          FROM push_commits WHERE sha IS NULL
          UNION ALL
          SELECT event_id, author_name, author_email, repo_id, commit_pos, false
          FROM first_commits WHERE sha IS NULL)
    WINDOW same_author AS (PARTITION BY event_id, author_name, author_email)
),
listed (table_name, repo_id, tally) AS (
    SELECT 'push_commits', repo_id, 'before' FROM push_commits
    UNION ALL SELECT 'push_commits', repo_id, 'inserted' FROM new_commits WHERE sha IS NOT NULL
    UNION ALL SELECT 'push_commits', repo_id, 'inserted' FROM without_sha
              WHERE NOT is_stored AND number > held
    UNION ALL SELECT 'push_commits', repo_id, 'removed' FROM without_sha
              WHERE is_stored AND number > due AND due > 0
    UNION ALL SELECT 'actor_repo_contributions', repo_id, 'before' FROM actor_repo_contributions
    UNION ALL SELECT 'actor_repo_contributions', repo_id, 'inserted' FROM new_edges
    UNION ALL SELECT 'funnel_events', repo_id, 'before' FROM funnel_events
    UNION ALL SELECT 'funnel_events', repo_id, 'inserted' FROM new_steps
)
SELECT table_name, repo_id, count(*) FILTER (tally = 'before') AS rows_before,
       count(*) FILTER (tally = 'inserted') AS inserted,
       count(*) FILTER (tally = 'removed') AS removed,
       rows_before + inserted - removed AS rows_after
FROM listed
GROUP BY table_name, repo_id
