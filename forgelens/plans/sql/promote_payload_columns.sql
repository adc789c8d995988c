SELECT event_id, event_type,
       CASE WHEN json_type(doc, '$.action') = 'VARCHAR'
            THEN doc ->> '$.action' END AS payload_action,
       CASE WHEN json_type(doc, '$.ref') = 'VARCHAR' THEN doc ->> '$.ref' END AS git_ref,
       CASE WHEN json_type(doc, '$.release.tag_name') = 'VARCHAR'
            THEN doc ->> '$.release.tag_name' END AS release_tag,
       CASE WHEN json_type(doc, '$.size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.size' AS BIGINT) END AS push_size,
       CASE WHEN json_type(doc, '$.issue.number') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.issue.number' AS BIGINT) END AS issue_number
FROM ({{shared/events}})
