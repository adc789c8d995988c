WITH {{shared/waiting}}
SELECT event_id, event_type, created_at, actor_login, actor_id, repo_id, repo_name, is_new
FROM (SELECT *, true AS is_new FROM new_events
      UNION ALL BY NAME
      SELECT *, false AS is_new FROM stored_events)
