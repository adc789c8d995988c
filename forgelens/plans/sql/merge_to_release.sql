WITH releases AS (
    SELECT * FROM stored_events JOIN ({{promote_payload_columns}}) USING (event_id, event_type)
    WHERE event_type = 'ReleaseEvent' AND payload_action = 'published'
)
SELECT merged.event_id, merged.repo_id, merged.pr_author_login, merged.created_at AS merged_at,
       releases.created_at AS released_at, release_tag
FROM stored_events AS merged
LEFT JOIN releases ON releases.repo_id = merged.repo_id AND releases.created_at >= merged.created_at
WHERE merged.event_type = 'PullRequestEvent' AND merged.pr_merged
QUALIFY row_number() OVER (PARTITION BY merged.event_id ORDER BY released_at, releases.event_id) = 1
