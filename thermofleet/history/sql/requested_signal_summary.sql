SELECT request_id, signal_name, count(signal_value) AS n, min(signal_value) AS min_value,
    quantile_cont(signal_value, 0.25) AS q1, quantile_cont(signal_value, 0.5) AS median,
    quantile_cont(signal_value, 0.75) AS q3, max(signal_value) AS max_value,
    avg(signal_value) AS mean, stddev_samp(signal_value) AS stddev
FROM history_requests LEFT JOIN filled_signals USING (request_id, signal_name)
WHERE signal_name IN (FROM controls UNION FROM numeric_signals)
GROUP BY ALL
