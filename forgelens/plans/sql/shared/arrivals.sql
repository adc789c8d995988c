-- Each arrival of a waiting event once, with its payload as JSON.
SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM raw_events
