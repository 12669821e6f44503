WITH shown AS (
    SELECT mac_address, count(seq) AS history_rows, min(event_time) AS first_time,
        max(event_time) AS last_time, count(comp_rly) AS signal_rows, avg(comp_rly) AS signal_mean
    FROM (SELECT DISTINCT mac_address FROM registry WHERE mac_address IS NOT NULL)
    LEFT JOIN (FROM filled WHERE scope = 'trailing range') USING (mac_address)
    GROUP BY ALL
)
SELECT * FROM shown
LEFT JOIN (SELECT mac_address, max(COLUMNS('^hrs')) FROM main_units GROUP BY ALL)
USING (mac_address)
