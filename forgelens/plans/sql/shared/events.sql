-- Stored events with their payload as JSON.
SELECT *, try_cast(raw_payload AS JSON) AS doc FROM stored_events
