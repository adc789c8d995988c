WITH counts AS (
    SELECT language, actor, count(*) AS merge_count, count(DISTINCT repo_id) AS repos
    FROM ({{merged_prs}})
    GROUP BY ALL
)
SELECT language, actor,
       row_number() OVER (PARTITION BY language ORDER BY merge_count DESC, repos DESC, actor)
           AS expert_rank,
       merge_count, repos, merge_count / sum(merge_count) OVER (PARTITION BY actor) AS focus
FROM counts
QUALIFY expert_rank <= 20
