WITH flags AS (
    SELECT actor_login, is_bot AS old_flag,
           regexp_matches(lower(actor_login), '\[bot\]|_bot|-ci|dependabot|github-actions|renovate')
               AS new_flag
    FROM stored_events
)
SELECT actor_login, new_flag AS is_bot, count(*) AS changed_rows
FROM flags
WHERE new_flag <> old_flag
GROUP BY ALL
