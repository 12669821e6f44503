WITH linked AS (
    SELECT *,
        CASE WHEN event_time <= lag(event_time) OVER unit + INTERVAL 30 MINUTE
            THEN lag(comp_rly) OVER unit != 0
        END AS was_on,
        CASE WHEN lead(event_time) OVER unit <= event_time + INTERVAL 30 MINUTE
            AND lead(comp_rly) OVER unit = 0 THEN lead(event_time) OVER unit
        END AS off_at
    FROM main_units WHERE event_time IS NOT NULL AND comp_rly IS NOT NULL
    WINDOW unit AS (PARTITION BY mac_address ORDER BY tick)
)
SELECT mac_address, arg_min(record_id, tick) AS first_record_id, min(event_time) AS started_at,
    max(event_time) AS last_on_at, max(off_at) AS stopped_at, count(*) AS readings,
    CASE WHEN bool_or(NOT was_on) THEN (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 END
        AS run_seconds
FROM (
    SELECT *, sum((was_on IS NOT TRUE)::INT) OVER (PARTITION BY mac_address ORDER BY tick) AS run
    FROM linked WHERE comp_rly != 0
)
GROUP BY mac_address, run
