WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS reports
    FROM (SELECT record_id, mac_address, unnest(alarm_codes) AS code FROM main_units)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS reports_both,
    count(DISTINCT a.mac_address) AS modules, a.reports AS reports_a, b.reports AS reports_b,
    count(*) * (SELECT count(DISTINCT record_id) FROM held) / (a.reports * b.reports) AS lift
FROM held a JOIN held b ON a.record_id = b.record_id AND a.code < b.code
GROUP BY a.code, b.code, a.reports, b.reports
