SELECT mac_address, grid_time, count(*) AS reports,
    arg_max(COLUMNS(['lohtrtmp', 'uphtrtmp', 'ambientt', 'evaptemp', 'suctiont', 'disctemp']), tick)
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) + i * INTERVAL 15 MINUTE AS grid_time
    FROM main_units, range(5) AS steps(i)
)
WHERE event_time <= grid_time AND event_time > grid_time - INTERVAL 1 HOUR
GROUP BY ALL
