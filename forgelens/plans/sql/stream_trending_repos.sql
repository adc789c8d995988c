SELECT to_timestamp((floor(epoch(occurred_at) / 21600) - back) * 21600) AS period_start, repo_id,
       count(*) FILTER (event_type = 'WatchEvent') AS stars,
       count(*) FILTER (event_type = 'ForkEvent') AS forks
FROM funnel_events, range(4) AS slides (back)
GROUP BY ALL
HAVING stars >= 10
