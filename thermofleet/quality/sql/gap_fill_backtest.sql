WITH placed AS (
    SELECT record_id,
        row_number() OVER (PARTITION BY mac_address, device_base_address ORDER BY tick) AS place
    FROM in_series WHERE event_time IS NOT NULL
),
neighboured AS (
    SELECT signal_name, signal_value AS v, place AS p, epoch_us(event_time) AS t,
        lag(v) OVER known AS v0, lag(p) OVER known AS p0, lag(t) OVER known AS t0,
        lead(v) OVER known AS v1, lead(p) OVER known AS p1, lead(t) OVER known AS t1
    FROM readings JOIN placed USING (record_id) ANTI JOIN controls USING (signal_name)
    WHERE signal_name NOT IN ('whtrsetp', 'anodests', 'hotwater')
    WINDOW known AS (PARTITION BY mac_address, device_base_address, signal_name ORDER BY tick)
),
estimated AS (
    SELECT signal_name, v,
        CASE WHEN t1 - t0 <= 3600e6 THEN 'hour' WHEN t1 - t0 <= 86400e6 THEN 'day' ELSE 'longer' END
            AS gap_span,
        unnest(['carry', 'position', 'time']) AS fill_rule,
        unnest([v0, v0 + (v1 - v0) * (p - p0) / (p1 - p0), v0 + (v1 - v0) * (t - t0) / (t1 - t0)])
            AS estimate
    FROM neighboured WHERE t0 < t AND t < t1
)
SELECT signal_name, gap_span, fill_rule, count(*) AS trials, avg(miss) AS mean_error,
    median(miss) AS median_error
FROM (SELECT *, if(abs(estimate - v) < 1e-9, 0, abs(estimate - v)) AS miss FROM estimated)
GROUP BY ALL
