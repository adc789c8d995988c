WITH sizes AS (
    SELECT actor_login AS login, count(*) AS repos FROM ({{shared/memberships}}) GROUP BY ALL
)
SELECT actor_login, partner,
       row_number() OVER (PARTITION BY actor_login ORDER BY shared_repos DESC, partner)
           AS partner_rank,
       shared_repos, shared_repos / (own.repos + theirs.repos - shared_repos) AS jaccard
FROM ({{shared/ties}})
JOIN sizes AS own ON own.login = actor_login
JOIN sizes AS theirs ON theirs.login = partner
QUALIFY partner_rank <= 5
