SELECT event_id, event_type, created_at, actor_login, repo_id,
       coalesce(list_sort(list_distinct(json_keys(doc))), []) AS payload_keys,
       payload AS raw_payload
FROM ({{shared/first_arrivals}})
WHERE event_type NOT IN ({{shared/known_types}})
