SELECT mac_address, arg_min(record_id, tick) AS first_record_id, min(event_time) AS started_at,
    last(next_time ORDER BY tick) AS recovered_at, count(*) AS readings,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM (
    SELECT *, count(*) FILTER (hotwater > 0) OVER unit AS run,
        lead(event_time) OVER unit AS next_time
    FROM main_units WHERE event_time IS NOT NULL AND hotwater IS NOT NULL
    WINDOW unit AS (PARTITION BY mac_address ORDER BY tick)
)
WHERE hotwater <= 0 GROUP BY mac_address, run
