WITH {{shared/waiting}},
counted (table_name, rows_before, offered, inserted) AS (
    SELECT 'stored_events', (SELECT count(*) FROM stored_events),
           (SELECT count(*) FROM arrivals), (SELECT count(*) FROM new_events)
    UNION ALL
    SELECT 'push_commits', (SELECT count(*) FROM push_commits),
           (SELECT count(*) FROM offered_commits), (SELECT count(*) FROM new_commits)
    UNION ALL
    SELECT 'actor_repo_contributions', (SELECT count(*) FROM actor_repo_contributions),
           (SELECT count(*) FROM offered_edges), (SELECT count(*) FROM new_edges)
    UNION ALL
    SELECT 'funnel_events', (SELECT count(*) FROM funnel_events),
           (SELECT count(*) FROM offered_steps), (SELECT count(*) FROM new_steps)
)
SELECT *, rows_before + inserted AS rows_after FROM counted
