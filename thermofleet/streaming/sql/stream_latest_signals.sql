SELECT mac_address, signal_name, signal_value, event_time, record_id
FROM readings
WHERE device_base_address = 4736 AND from_device AND event_time IS NOT NULL
    AND signal_name IN (FROM controls UNION FROM numeric_signals)
QUALIFY tick = max(tick) OVER (PARTITION BY mac_address, signal_name)
