WITH steps AS (
    SELECT mac_address, lag(event_time) OVER unit AS since, event_time AS until,
        greatest(totalkwh - lag(totalkwh) OVER unit, 0) AS rise
    FROM main_units WHERE event_time IS NOT NULL AND totalkwh IS NOT NULL
    WINDOW unit AS (PARTITION BY mac_address ORDER BY tick)
    QUALIFY until <= since + INTERVAL 42 DAY
),
shares AS (
    SELECT *, epoch_us(until) - epoch_us(since) AS length,
        epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight))
            AS overlap
    FROM (
        SELECT *, unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY)) AS midnight
        FROM steps
    )
)
SELECT mac_address, midnight::DATE AS event_day,
    sum(rise * if(length = 0, 1, overlap / length)) AS kwh, sum(overlap) / 1e6 AS covered_seconds
FROM shares WHERE overlap > 0 OR length = 0 GROUP BY ALL
