SELECT record_id, mac_address, device_base_address, timestamp_text,
    row_number() OVER (series ORDER BY tick) AS seq, count(*) OVER series AS series_reports
FROM in_series
WINDOW series AS (PARTITION BY mac_address, device_base_address)
QUALIFY seq <= 600000
