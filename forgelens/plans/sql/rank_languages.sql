SELECT * EXCLUDE (total_merges),
       row_number() OVER (PARTITION BY actor ORDER BY merge_count DESC, language) AS language_rank
FROM ({{qualified_languages}})
QUALIFY language_rank <= 3
