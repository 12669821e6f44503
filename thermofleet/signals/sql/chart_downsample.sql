SELECT record_id, mac_address, signal_name, event_time, signal_value
FROM temperatures WHERE device_base_address = 4736 AND event_time IS NOT NULL
WINDOW period AS (PARTITION BY mac_address, signal_name, date_trunc('hour', event_time))
QUALIFY 1 IN (
    row_number() OVER (period ORDER BY tick),
    row_number() OVER (period ORDER BY tick DESC),
    row_number() OVER (period ORDER BY signal_value, tick),
    row_number() OVER (period ORDER BY signal_value DESC, tick)
)
