WITH observations AS (
    SELECT *, coalesce(lag(alarm_codes) OVER (PARTITION BY mac_address ORDER BY tick), []) AS before
    FROM main_units WHERE event_time IS NOT NULL AND sends_registers
)
SELECT record_id, mac_address, event_time,
    unnest([c FOR c IN alarm_codes IF c NOT IN before]) AS alarm_code, 'raised' AS transition
FROM observations
UNION ALL
SELECT record_id, mac_address, event_time,
    unnest([c FOR c IN before IF c NOT IN alarm_codes]), 'cleared'
FROM observations
