WITH incoming AS (
    SELECT event_type, created_at, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM ({{shared/first_arrivals}}), json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
),
known AS (SELECT DISTINCT event_type, unnest(json_keys(doc)) AS field_name FROM ({{shared/events}}))
SELECT event_type, field_name, count(*) AS event_count, min(created_at) AS first_seen,
       list(DISTINCT json_type ORDER BY json_type) AS json_types,
       count(known.field_name) = 0 AS is_new
FROM incoming LEFT JOIN known USING (event_type, field_name)
GROUP BY event_type, field_name
