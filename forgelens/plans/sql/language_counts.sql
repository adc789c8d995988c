SELECT actor, language, count(*) AS merge_count FROM ({{merged_prs}}) GROUP BY ALL
