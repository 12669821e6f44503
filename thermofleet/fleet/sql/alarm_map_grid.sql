WITH cells AS (
    SELECT grid_degrees, (floor(lat / grid_degrees) * grid_degrees)::INT AS south,
        (floor(lon / grid_degrees) * grid_degrees)::INT AS west, mac_address, alarm_text
    FROM places LEFT JOIN main_alarm_cells USING (mac_address),
        unnest([1, 4, 16]) AS sizes(grid_degrees)
)
SELECT grid_degrees, south, west, count(DISTINCT mac_address) AS modules,
    count(DISTINCT mac_address) FILTER (alarm_text IS NOT NULL) AS alarmed_modules,
    count(alarm_text) AS alarm_count, first(alarm_text ORDER BY n DESC, alarm_text) AS top_alarm
FROM (
    SELECT *, count(alarm_text) OVER (PARTITION BY grid_degrees, south, west, alarm_text) AS n
    FROM cells
)
GROUP BY ALL
