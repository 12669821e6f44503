WITH marked AS (
    SELECT *, sw_versn IS DISTINCT FROM lag(sw_versn) OVER (
        PARTITION BY mac_address, device_base_address ORDER BY tick
    ) AS starts
    FROM heaters WHERE event_time IS NOT NULL AND sw_versn IS NOT NULL
),
periods AS (
    SELECT mac_address, device_base_address, period_number, sw_versn AS software_version,
        min(event_time) AS valid_from, count(*) AS readings
    FROM (
        SELECT *, sum(starts::INT) OVER (
            PARTITION BY mac_address, device_base_address ORDER BY tick
        )::INT AS period_number
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (series ORDER BY period_number) AS valid_to,
    software_version = max(software_version) OVER series AS is_greatest
FROM periods
WINDOW series AS (PARTITION BY mac_address, device_base_address)
