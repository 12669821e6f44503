WITH weighed AS (
    SELECT mac_address, signal_name, signal_value, least(3600000000, coalesce(
        epoch_us(lead(event_time) OVER (PARTITION BY mac_address, signal_name ORDER BY tick))
        - epoch_us(event_time),
        0
    )) AS weight
    FROM temperatures WHERE device_base_address = 4736 AND event_time IS NOT NULL
)
SELECT mac_address, signal_name, sum(weight) / 1e6 AS covered_seconds,
    sum(weight * signal_value) / sum(weight) AS weighted_mean,
    min(signal_value) FILTER (holds_half) AS weighted_median
FROM (
    SELECT *,
        2 * sum(weight) OVER (probe ORDER BY signal_value) >= sum(weight) OVER probe AS holds_half
    FROM weighed WINDOW probe AS (PARTITION BY mac_address, signal_name)
)
GROUP BY ALL HAVING sum(weight) > 0
