WITH RECURSIVE parents AS (
    SELECT fork_forkee_repo_id AS fork_repo_id,
           first(repo_id ORDER BY created_at, repo_id) AS parent_repo_id
    FROM stored_events
    WHERE event_type = 'ForkEvent' AND fork_forkee_repo_id <> repo_id
    GROUP BY ALL
),
descent (fork_repo_id, root_repo_id, depth) AS (
    SELECT fork_repo_id, parent_repo_id, 1 FROM parents
    WHERE parent_repo_id NOT IN (SELECT fork_repo_id FROM parents)
    UNION ALL
    SELECT parents.fork_repo_id, root_repo_id, depth + 1
    FROM descent JOIN parents ON parent_repo_id = descent.fork_repo_id
)
SELECT *, nullif(count(root_repo_id) OVER (PARTITION BY root_repo_id), 0) AS family_forks
FROM parents LEFT JOIN descent USING (fork_repo_id)
