WITH arrivals AS (
    SELECT ('0x' || record_id[:8])::BIGINT * 1000000 AS stored,
        (stored - epoch_us(event_time)) / 1e6 AS delay,
        event_time < lag(event_time) OVER (
            PARTITION BY mac_address, device_base_address ORDER BY record_id
        ) AS is_out_of_order
    FROM in_series WHERE event_time IS NOT NULL AND regexp_matches(record_id, '^[0-9a-fA-F]{8}')
)
SELECT make_timestamp(stored)::DATE AS stored_day, count(*) AS reports,
    count(*) FILTER (delay > 3600) AS late_reports,
    count(*) FILTER (is_out_of_order) AS out_of_order,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay
FROM arrivals GROUP BY ALL
