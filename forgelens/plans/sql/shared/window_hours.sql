SELECT sim_hour, strftime(sim_hour, '%Y-%m-%d-%-H.json.gz') AS filename
FROM range(TIMESTAMPTZ '2024-01-15 00:00:00+00', TIMESTAMPTZ '2024-01-21 00:00:00+00',
           INTERVAL 1 HOUR) AS hours (sim_hour)
