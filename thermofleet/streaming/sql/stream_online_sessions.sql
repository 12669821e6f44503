WITH marked AS (
    SELECT mac_address, event_time, tick,
        event_time > lag(event_time) OVER module + INTERVAL 30 MINUTE AS after_pause
    FROM stripped WHERE mac_address IS NOT NULL AND event_time IS NOT NULL AND from_device
    WINDOW module AS (PARTITION BY mac_address ORDER BY tick)
)
SELECT mac_address, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY mac_address ORDER BY tick) AS run
    FROM marked
)
GROUP BY mac_address, run
