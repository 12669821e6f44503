WITH held AS (
    SELECT mac_address, powrwatt, last_value(whtrmode IGNORE NULLS) OVER unit AS whtrmode,
        least(coalesce(epoch_us(lead(event_time) OVER unit) - epoch_us(event_time), 0), 86400000000)
            AS micros
    FROM main_units WHERE event_time IS NOT NULL AND from_device
    WINDOW unit AS (PARTITION BY mac_address ORDER BY tick)
)
SELECT mac_address, whtrmode, sum(micros) / 1e6 AS seconds_in_mode,
    sum(micros) / nullif(sum(sum(micros)) OVER (PARTITION BY mac_address), 0) AS share,
    avg(powrwatt) AS mean_powrwatt
FROM held WHERE whtrmode IS NOT NULL GROUP BY mac_address, whtrmode
