SELECT mac_address, signal_name AS counter_name, count(*) AS readings,
    coalesce(sum(change) FILTER (change > 0), 0) AS run_hours,
    count(*) FILTER (change < 0) AS resets, max(signal_value) AS max_hours
FROM (
    SELECT *, CASE WHEN event_time <= lag(event_time) OVER counter + INTERVAL 42 DAY
        THEN signal_value - lag(signal_value) OVER counter
    END AS change
    FROM readings
    WHERE device_base_address = 4736 AND event_time IS NOT NULL AND signal_name LIKE 'hrs%'
    WINDOW counter AS (PARTITION BY mac_address, signal_name ORDER BY tick)
)
GROUP BY ALL
