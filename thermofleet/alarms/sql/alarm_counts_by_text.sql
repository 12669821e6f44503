SELECT alarm_text, count(*) AS alarm_count
FROM alarm_cells WHERE device_base_address = 4736 GROUP BY ALL ORDER BY alarm_text
