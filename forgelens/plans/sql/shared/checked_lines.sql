-- Every non-blank line with its verdict. DuckDB reads the first of a repeated key, so the
-- top-level object is rebuilt from the last ones.
WITH lines AS (
    SELECT DISTINCT line_id, source_hour,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS line
    FROM feed_lines
),
members AS (
    SELECT line_id, member.key, arg_max(member.value, member.id) AS value
    FROM lines, json_each(try_cast(line AS JSON)) AS member
    WHERE starts_with(line, '{')
    GROUP BY line_id, member.key
),
objects AS (SELECT line_id, json_group_object(key, value) AS event FROM members GROUP BY line_id)
SELECT line_id, source_hour, event,
       CASE
           WHEN NOT json_valid(line) THEN 'json'
           WHEN json_type(event, '$.id') = 'VARCHAR'
            AND json_type(event, '$.type') = 'VARCHAR'
            AND regexp_matches(event ->> '$.created_at', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
            AND try_cast(event ->> '$.created_at' AS TIMESTAMPTZ) IS NOT NULL
            AND regexp_full_match(event ->> '$.repo.id', '-?\d+')
            AND try_cast(event ->> '$.repo.id' AS BIGINT) IS NOT NULL
            AND json_type(event, '$.repo.name') = 'VARCHAR'
            AND coalesce(json_type(event, '$.actor'), 'OBJECT') = 'OBJECT'
            AND coalesce(json_type(event, '$.payload'), 'OBJECT') = 'OBJECT'
            AND coalesce(json_type(event, '$.actor.login'), 'VARCHAR') = 'VARCHAR'
            AND regexp_full_match(coalesce(event ->> '$.actor.id', '0'), '-?\d+')
            AND try_cast(coalesce(event ->> '$.actor.id', '0') AS BIGINT) IS NOT NULL
            AND list_has_all(['VARCHAR', 'NULL'], json_type(event, [
                    '$.repo.url', '$.actor.display_login', '$.actor.gravatar_id', '$.actor.url',
                    '$.actor.avatar_url']))
           THEN NULL
           ELSE 'validation'
       END AS reject_reason
FROM lines LEFT JOIN objects USING (line_id)
WHERE line <> ''
