WITH {{shared/waiting}}
SELECT arrival_no, event_id, event_type, bad_path FROM shaped WHERE bad_path IS NOT NULL
