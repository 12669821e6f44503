WITH observations AS (
    SELECT *, row_number() OVER unit AS place, lead(event_time) OVER unit AS next_time
    FROM main_units WHERE event_time IS NOT NULL AND sends_registers
    WINDOW unit AS (PARTITION BY mac_address ORDER BY tick)
),
held AS (
    SELECT *, place - row_number() OVER (PARTITION BY mac_address, alarm_text ORDER BY place) AS run
    FROM (SELECT *, unnest(list_distinct(alarm_texts)) AS alarm_text FROM observations)
)
SELECT mac_address, alarm_text, arg_min(record_id, place) AS first_record_id,
    min(event_time) AS started_at, max(event_time) AS last_seen_at, count(*) AS observations,
    last(next_time ORDER BY place) AS cleared_at
FROM held GROUP BY mac_address, alarm_text, run
