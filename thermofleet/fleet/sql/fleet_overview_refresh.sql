SELECT 'versions' AS output_name, *
FROM greatest_versions SEMI JOIN registry_entries USING (mac_address)
UNION ALL BY NAME
SELECT 'alarms' AS output_name, alarm_text, count(*) AS alarm_count
FROM alarm_cells WHERE device_base_address = 4736 GROUP BY alarm_text
UNION ALL BY NAME
SELECT 'locations' AS output_name, mac_address, lat, lon,
    user_email || '</br>' || mac_address AS label
FROM registry_entries
