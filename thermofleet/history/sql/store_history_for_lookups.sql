SELECT 'days' AS output_name, left(timestamp_text, 10) AS text_day, NULL::BIGINT AS request_id,
    count(*) AS reports, arg_min(record_id, tick) AS first_record_id,
    arg_max(record_id, tick) AS last_record_id
FROM stripped GROUP BY text_day
UNION ALL
SELECT 'lookups', NULL, request_id, count(tick), arg_min(record_id, tick), arg_max(record_id, tick)
FROM history_requests LEFT JOIN (FROM scoped WHERE scope = 'request') USING (request_id)
GROUP BY request_id
