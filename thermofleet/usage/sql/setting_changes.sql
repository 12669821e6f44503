SELECT record_id, mac_address, device_base_address, signal_name, event_time AS changed_at,
    lag(event_time) OVER setting AS previous_at, lag(signal_value) OVER setting AS old_value,
    signal_value AS new_value
FROM readings
WHERE event_time IS NOT NULL AND from_device
    AND signal_name IN ('whtrcnfg', 'whtrenab', 'whtrmode', 'whtrsetp')
WINDOW setting AS (PARTITION BY mac_address, device_base_address, signal_name ORDER BY tick)
QUALIFY old_value != new_value
