SELECT mac_address, count(*) AS n, min(ambientt) AS min_value, quantile_cont(ambientt, 0.25) AS q1,
    quantile_cont(ambientt, 0.5) AS median, quantile_cont(ambientt, 0.75) AS q3,
    max(ambientt) AS max_value, avg(ambientt) AS mean, stddev_samp(ambientt) AS stddev
FROM filled WHERE scope = 'standard range' AND ambientt IS NOT NULL GROUP BY ALL
