WITH room AS (
    SELECT mac_address, ambientt AS v FROM filled WHERE scope = 'standard range' AND v IS NOT NULL
),
spreads AS (
    SELECT mac_address, min(v) AS low, max(v) AS high, stddev_samp(v) AS s, count(*) AS n,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM room GROUP BY ALL HAVING low < high
),
grids AS (
    SELECT mac_address, i::INT AS grid_index,
        0.9 * if(iqr > 0, least(s, iqr / 1.34), s) * pow(n, -0.2) AS h,
        low - 2 * h + i * (high - low + 4 * h) / 49 AS x
    FROM spreads, range(50) AS steps(i)
)
SELECT mac_address, grid_index, x, if(mean < 1e-12, 0, mean) AS density
FROM (
    SELECT mac_address, grid_index, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
    FROM grids JOIN room USING (mac_address) GROUP BY ALL
)
