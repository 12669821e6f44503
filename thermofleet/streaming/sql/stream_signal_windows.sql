SELECT mac_address,
    time_bucket(INTERVAL 15 MINUTE, event_time) - i * INTERVAL 15 MINUTE AS window_start,
    count(*) AS reports, avg(powrwatt) AS mean_powrwatt, min(uphtrtmp) AS min_uphtrtmp,
    max(uphtrtmp) AS max_uphtrtmp
FROM main_units, range(4) AS steps(i)
WHERE event_time IS NOT NULL GROUP BY ALL
