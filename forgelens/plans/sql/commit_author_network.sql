WITH actor_repo_contributions AS (
    SELECT actor_login, repo_id, last(repo_name ORDER BY happened_at, repo_name) AS repo_name
    FROM ({{shared/credits}})
    GROUP BY ALL
)
SELECT * FROM ({{collaboration_network}})
ORDER BY distance, actor
