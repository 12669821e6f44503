SELECT * EXCLUDE (event_time, event_day, from_device), 'kept' AS merge_action
FROM reports ANTI JOIN latest_messages USING (record_id)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, received_at),
    if(record_id IN (SELECT record_id FROM reports), 'replaced', 'inserted') AS merge_action
FROM latest_messages
