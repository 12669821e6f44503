WITH modules AS (
    SELECT mac_address, count(*) - count(record_id) AS entries, count(record_id) AS reports,
        max(event_time) FILTER (event_time < '2024-02-26') AS last_seen
    FROM (FROM reports UNION ALL BY NAME FROM registry)
    WHERE mac_address IS NOT NULL GROUP BY ALL
)
SELECT *, CASE
    WHEN entries = 0 THEN 'unregistered'
    WHEN reports = 0 THEN 'never_reported'
    WHEN last_seen IS NULL OR last_seen < '2024-01-14' THEN 'silent'
    ELSE 'active'
END AS status
FROM modules
