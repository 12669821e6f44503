WITH shown AS (
    SELECT request_id, signal_name, signal_value AS v
    FROM filled_signals SEMI JOIN history_requests USING (request_id, signal_name)
    WHERE v IS NOT NULL
),
spreads AS (
    SELECT request_id, signal_name, min(v) AS low, max(v) AS high, stddev_samp(v) AS s,
        count(*) AS n, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM shown GROUP BY ALL HAVING low < high
),
grids AS (
    SELECT request_id, signal_name, i::INT AS grid_index,
        0.9 * if(iqr > 0, least(s, iqr / 1.34), s) * pow(n, -0.2) AS h,
        low - 2 * h + i * (high - low + 4 * h) / 49 AS x
    FROM spreads, range(50) AS steps(i)
)
SELECT request_id, signal_name, grid_index, x, if(mean < 1e-12, 0, mean) AS density
FROM (
    SELECT request_id, signal_name, grid_index, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
    FROM grids JOIN shown USING (request_id, signal_name) GROUP BY ALL
)
