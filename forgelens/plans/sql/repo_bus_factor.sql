WITH once AS (
    SELECT * FROM ({{attributable_commits}})
    QUALIFY sha IS NULL OR commit_id = min(commit_id) OVER (PARTITION BY repo_id, sha)
),
by_author AS (
    SELECT repo_id, count(*) AS commits,
           sum(count(*)) OVER (PARTITION BY repo_id) AS total,
           sum(count(*)) OVER (PARTITION BY repo_id ORDER BY count(*) DESC ROWS UNBOUNDED PRECEDING)
               AS so_far
    FROM once
    GROUP BY repo_id, author_name, author_email
)
SELECT repo_id, sum(commits)::BIGINT AS commit_count, count(*) AS authors,
       count(*) FILTER (2 * so_far <= total) + 1 AS bus_factor,
       max(commits) / sum(commits) AS top_author_share
FROM by_author
GROUP BY repo_id
