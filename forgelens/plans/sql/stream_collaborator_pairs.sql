{{pair_stats}}
