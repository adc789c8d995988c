SELECT * EXCLUDE (language_rank) FROM ({{rank_languages}}) ORDER BY actor, language_rank
