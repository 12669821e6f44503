WITH observations AS (
    SELECT *, coalesce(lag(alarm_codes) OVER (PARTITION BY mac_address ORDER BY tick), []) AS before
    FROM main_units WHERE event_time IS NOT NULL AND sends_registers
),
onsets AS (
    SELECT record_id, mac_address, event_time AS onset_at,
        unnest([c FOR c IN alarm_codes IF c NOT IN before]) AS alarm_code
    FROM observations
)
SELECT onsets.*, count(r.record_id) AS context_reports, max(disctemp) AS max_disctemp,
    avg(powrwatt) AS mean_powrwatt, arg_max(comp_rly, tick) AS last_comp_rly
FROM onsets LEFT JOIN main_units r ON r.mac_address = onsets.mac_address
    AND event_time >= onset_at - INTERVAL 1 HOUR AND event_time < onset_at
GROUP BY ALL
