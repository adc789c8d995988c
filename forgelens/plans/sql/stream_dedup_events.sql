SELECT event_id, arrival_no, event_type, created_at, actor_login, repo_id, repo_name
FROM ({{shared/first_arrivals}})
