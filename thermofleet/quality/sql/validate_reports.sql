SELECT record_id, timestamp_text[:10] AS text_day, event_time, CASE
    WHEN mac_address IS NULL THEN 'no_module'
    WHEN device_base_address IS NULL THEN 'no_base_address'
    WHEN device_base_address NOT BETWEEN 4736 AND 4767 THEN 'foreign_address'
    WHEN event_time IS NULL THEN 'unreadable_time'
    WHEN NOT from_device THEN 'not_from_device'
    ELSE 'ok'
END AS verdict
FROM reports
