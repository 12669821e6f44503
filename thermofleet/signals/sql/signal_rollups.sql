SELECT grain, if(grain = 'fleet_day', NULL, mac_address) AS mac_address,
    date_trunc(if(grain = 'device_hour', 'hour', 'day'), event_time) AS period_start, signal_name,
    count(*) AS n, min(signal_value) AS min_value, max(signal_value) AS max_value,
    avg(signal_value) AS mean
FROM readings SEMI JOIN numeric_signals USING (signal_name),
    unnest(['device_hour', 'device_day', 'fleet_day']) AS grains(grain)
WHERE device_base_address = 4736 AND from_device AND event_time IS NOT NULL
GROUP BY ALL
