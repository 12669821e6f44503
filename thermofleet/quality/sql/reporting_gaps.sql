SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT mac_address, device_base_address,
        lag(event_time) OVER (PARTITION BY mac_address, device_base_address ORDER BY tick)
            AS gap_start,
        event_time AS gap_end
    FROM in_series WHERE from_device
)
WHERE gap_seconds > 86400
