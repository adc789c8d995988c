-- The valid lines, in the shape of arrivals.
SELECT line_id AS arrival_no,
       event ->> '$.id' AS event_id,
       event ->> '$.type' AS event_type,
       try_cast(event ->> '$.created_at' AS TIMESTAMPTZ) AS created_at,
       coalesce(event ->> '$.actor.login', '') AS actor_login,
       try_cast(event ->> '$.actor.id' AS BIGINT) AS actor_id,
       try_cast(event ->> '$.repo.id' AS BIGINT) AS repo_id,
       event ->> '$.repo.name' AS repo_name,
       coalesce(event -> '$.payload', '{}') AS doc
FROM ({{shared/checked_lines}})
WHERE reject_reason IS NULL
