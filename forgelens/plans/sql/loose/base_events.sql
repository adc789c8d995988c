-- The spacing and key order of raw_payload may differ.
SELECT arrival_no AS line_id, event_id, event_type, created_at, actor_login, actor_id,
       {{shared/is_bot}} AS is_bot, repo_id, repo_name, doc::VARCHAR AS raw_payload
FROM ({{shared/line_arrivals}})
