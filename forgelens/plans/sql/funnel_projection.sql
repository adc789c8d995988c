WITH {{shared/waiting}}
SELECT * FROM first_steps
