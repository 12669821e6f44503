WITH subjects AS (
    SELECT max(prodmodn) AS model, min(event_time) FILTER (len(alarm_texts) > 0) AS failed_at,
        (epoch_us(coalesce(failed_at, max(event_time))) - epoch_us(min(event_time)))
            // 86400000000 AS days
    FROM main_units WHERE event_time >= '2024-01-01' AND event_time < '2024-03-01'
    GROUP BY mac_address
),
steps AS (
    SELECT model, days::INT AS elapsed_days,
        sum(count(*)) OVER (PARTITION BY model ORDER BY days DESC)::BIGINT AS at_risk,
        count(failed_at) AS failures, count(*) - count(failed_at) AS censored
    FROM subjects GROUP BY model, days
)
SELECT *,
    product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY elapsed_days) AS survival
FROM steps
