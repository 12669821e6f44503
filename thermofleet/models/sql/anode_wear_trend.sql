SELECT mac_address, count(*) AS readings,
    CASE WHEN max(event_time) >= min(event_time) + INTERVAL 1 DAY
        THEN regr_intercept(anodea2d, days)
    END AS level_at_end,
    CASE WHEN level_at_end IS NOT NULL THEN regr_slope(anodea2d, days) END AS slope_per_day
FROM (
    SELECT *, (epoch_us(event_time) - epoch_us(TIMESTAMP '2024-03-01')) / 86400e6 AS days
    FROM main_units
)
WHERE anodea2d IS NOT NULL AND event_time >= '2024-01-01' AND event_time < '2024-03-01'
GROUP BY mac_address
