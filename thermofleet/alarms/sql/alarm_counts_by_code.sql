SELECT alarm_code, count(*) AS alarm_count
FROM alarm_cells WHERE alarm_code != alarm_text GROUP BY ALL ORDER BY alarm_count DESC, alarm_code
