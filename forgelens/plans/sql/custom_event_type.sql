WITH handled AS (
    SELECT *,
           CASE event_type WHEN 'PullRequestReviewEvent' THEN 'review'
                           WHEN 'MirrorSyncEvent' THEN 'mirror'
                           WHEN 'ReleaseEvent' THEN 'release'
                           ELSE 'other' END AS handler,
           CASE handler WHEN 'review' THEN json_extract(doc, '$.review.state')
                        WHEN 'release' THEN json_extract(doc, '$.release.tag_name')
                        WHEN 'other' THEN json_extract(doc, '$.action') END AS found
    FROM ({{shared/first_arrivals}})
    WHERE event_type = 'ReleaseEvent' OR event_type NOT IN ({{shared/known_types}})
)
SELECT event_id, event_type, handler,
       CASE WHEN json_type(found) = 'VARCHAR' THEN found ->> '$' END AS detail,
       (SELECT count(*) FROM unnest(json_type(doc, '$.commits[*]')) AS element (kind)
        WHERE handler = 'mirror' AND kind = 'OBJECT') AS commit_rows,
       (handler = 'review' AND actor_login <> '')::BIGINT AS contribution_rows
FROM handled
