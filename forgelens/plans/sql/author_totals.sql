SELECT actor, count(*) AS total_merges FROM ({{merged_prs}}) GROUP BY ALL HAVING total_merges >= 10
