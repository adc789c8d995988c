WITH {{shared/waiting}}
SELECT *, true AS is_new FROM new_steps
UNION ALL BY NAME
SELECT *, false AS is_new FROM funnel_events
