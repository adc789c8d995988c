WITH {{shared/waiting}}
SELECT * FROM first_events
