WITH copies AS (
    -- A JSON value is the sorted list of its nodes, each with its path.
    SELECT *, coalesce(
        (SELECT list((fullkey, type, atom::VARCHAR) ORDER BY fullkey)::VARCHAR
         FROM json_tree(try_cast(payload AS JSON))), payload) AS payload_value
    FROM raw_events
)
SELECT event_id, min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no,
       flatten([if(count(DISTINCT event_type) > 1, ['event_type'], []),
                if(count(DISTINCT created_at) > 1, ['created_at'], []),
                if(count(DISTINCT [actor_id]) > 1, ['actor_id'], []),
                if(count(DISTINCT actor_login) > 1, ['actor_login'], []),
                if(count(DISTINCT repo_id) > 1, ['repo_id'], []),
                if(count(DISTINCT repo_name) > 1, ['repo_name'], []),
                if(count(DISTINCT payload_value) > 1, ['payload'], [])]) AS differing_fields
FROM copies
GROUP BY event_id
HAVING len(differing_fields) > 0
