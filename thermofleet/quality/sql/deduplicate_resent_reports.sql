SELECT min(record_id) AS record_id, * EXCLUDE (record_id, event_time, event_day, from_device),
    count(*) AS copies
FROM reports GROUP BY ALL
