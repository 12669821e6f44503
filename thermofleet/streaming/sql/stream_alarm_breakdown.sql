SELECT alarm_text, registered, count(*) AS alarm_count
FROM (
    SELECT *, coalesce(mac_address IN (SELECT mac_address FROM registry), false) AS registered
    FROM alarm_cells WHERE device_base_address = 4736
)
GROUP BY ALL
