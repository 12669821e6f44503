SELECT mac_address, device_base_address, signal_name, arg_min(record_id, tick) AS first_record_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, signal_value
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY mac_address, device_base_address, signal_name ORDER BY tick)
        - row_number() OVER (
            PARTITION BY mac_address, device_base_address, signal_name, signal_value ORDER BY tick
        ) AS run
    FROM temperatures WHERE event_time IS NOT NULL
)
GROUP BY mac_address, device_base_address, signal_name, signal_value, run
HAVING count(*) >= 10
