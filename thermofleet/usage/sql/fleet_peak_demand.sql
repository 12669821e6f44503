WITH holds AS (
    SELECT mac_address, device_base_address, powrwatt, event_time AS since,
        least(next_time, event_time + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, lead(event_time) OVER (PARTITION BY mac_address, device_base_address ORDER BY tick)
            AS next_time
        FROM heaters WHERE event_time IS NOT NULL AND powrwatt IS NOT NULL
    )
    WHERE next_time > event_time
),
pieces AS (
    SELECT *, period_start + INTERVAL 15 MINUTE AS period_end,
        epoch(least(until, period_end) - greatest(since, period_start)) AS held_seconds
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, since), until, INTERVAL 15 MINUTE))
            AS period_start
        FROM holds
    )
),
instants AS (
    SELECT DISTINCT period_start, instant
    FROM (SELECT *, unnest([period_start, since, until]) AS instant FROM pieces)
    WHERE instant >= period_start AND instant < period_end
),
loads AS (
    SELECT period_start, sum(if(since <= instant AND instant < until, powrwatt, 0)) AS watts
    FROM instants JOIN pieces USING (period_start) GROUP BY period_start, instant
)
SELECT period_start, count(DISTINCT (mac_address, device_base_address)) AS units,
    sum(held_seconds) AS covered_seconds, sum(held_seconds * powrwatt) / 900 AS mean_watts,
    (SELECT max(watts) FROM loads WHERE loads.period_start = pieces.period_start) AS peak_watts
FROM pieces GROUP BY period_start
