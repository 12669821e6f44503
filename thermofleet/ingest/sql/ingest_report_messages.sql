SELECT * EXCLUDE (received_at),
    CASE WHEN regexp_full_match(
        timestamp_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN
        try_cast(regexp_replace(timestamp_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(timestamp_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(try_cast(regexp_extract(timestamp_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END::DATE AS event_day
FROM valid_messages
