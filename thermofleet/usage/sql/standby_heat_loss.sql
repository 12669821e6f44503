WITH states AS (
    SELECT mac_address, device_base_address, tick, event_time,
        if(
            lohtrtmp BETWEEN 32 AND 212 AND uphtrtmp BETWEEN 32 AND 212,
            (lohtrtmp + uphtrtmp) / 2, NULL
        ) AS tank,
        last_value(comp_rly IGNORE NULLS) OVER so_far = 0
            AND last_value(heatctrl IGNORE NULLS) OVER so_far = 0 AS is_off,
        last_value(hotwater IGNORE NULLS) OVER so_far AS water,
        lag(hotwater IGNORE NULLS) OVER so_far AS water_before
    FROM heaters WHERE event_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY mac_address, device_base_address ORDER BY tick)
),
steps AS (
    SELECT mac_address, device_base_address, lag(tick) OVER so_far AS first_tick, tick AS last_tick,
        epoch(event_time - lag(event_time) OVER so_far) / 3600 AS lasted,
        lag(tank) OVER so_far - tank AS cooled
    FROM states WHERE tank IS NOT NULL
    WINDOW so_far AS (PARTITION BY mac_address, device_base_address ORDER BY tick)
),
standby AS (
    SELECT steps.* FROM steps JOIN states USING (mac_address, device_base_address)
    WHERE lasted > 0 AND lasted <= 0.5 AND tick BETWEEN first_tick AND last_tick
    GROUP BY ALL
    HAVING bool_and(coalesce(
        is_off AND water IS NOT NULL AND (tick = first_tick OR water >= water_before), false
    ))
)
SELECT mac_address, device_base_address, count(lasted) AS standby_steps,
    coalesce(sum(lasted), 0) AS standby_hours, sum(cooled) / sum(lasted) AS cooling_rate
FROM (SELECT DISTINCT mac_address, device_base_address FROM heaters)
LEFT JOIN standby USING (mac_address, device_base_address)
GROUP BY ALL
