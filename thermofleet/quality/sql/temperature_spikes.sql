SELECT record_id, mac_address, device_base_address, event_time, signal_name, signal_value,
    median(signal_value) OVER recent AS baseline
FROM temperatures WHERE event_time IS NOT NULL
WINDOW recent AS (
    PARTITION BY mac_address, device_base_address, signal_name ORDER BY tick
    ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 11 AND abs(signal_value - baseline) > 90
