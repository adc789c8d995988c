WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM ({{shared/memberships}})
    WHERE NOT {{shared/is_bot}}
),
candidates AS (
    SELECT one.repo_id, other.repo_id AS similar_repo_id, count(*) AS shared_people,
           count(*) / (one.size + other.size - count(*)) AS jaccard
    FROM people AS one JOIN people AS other USING (actor_login)
    WHERE one.repo_id <> other.repo_id
    GROUP BY one.repo_id, other.repo_id, one.size, other.size
    HAVING shared_people >= 2
)
SELECT repo_id, similar_repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY jaccard DESC, similar_repo_id)
           AS similarity_rank,
       shared_people, jaccard
FROM candidates
QUALIFY similarity_rank <= 5
