SELECT mac_address, alarm_code, count(*) AS alarm_count,
    row_number() OVER (PARTITION BY mac_address ORDER BY alarm_count DESC, alarm_code)::INT
        AS count_rank
FROM main_alarm_cells
WHERE from_device AND timestamp_text > '2024-01-05' AND timestamp_text < '2024-01-25'
    AND alarm_code != alarm_text
GROUP BY mac_address, alarm_code
