SELECT alarm_text, count(*) AS alarm_count, count(*) / sum(count(*)) OVER () AS share
FROM alarm_cells WHERE device_base_address = 4736 GROUP BY alarm_text
