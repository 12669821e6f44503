WITH days AS (SELECT DATE '2024-01-14' + i::INT AS event_day FROM range(43) AS steps(i)),
versions AS (
    SELECT days.event_day, mac_address, device_base_address,
        arg_max(sw_versn, tick) AS software_version
    FROM days JOIN heaters ON heaters.event_day <= days.event_day
    WHERE sw_versn IS NOT NULL AND mac_address IN (SELECT mac_address FROM registry)
    GROUP BY ALL
)
SELECT event_day, software_version, count(*) AS units,
    count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS share
FROM versions GROUP BY event_day, software_version
