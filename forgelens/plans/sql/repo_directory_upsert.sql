WITH {{shared/waiting}}
SELECT repo_id, first(repo_name ORDER BY created_at DESC, event_id DESC) AS repo_name,
       min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS event_count,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT *, true AS is_new FROM new_events
      UNION ALL BY NAME
      SELECT *, false AS is_new FROM stored_events)
GROUP BY repo_id
