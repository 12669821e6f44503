SELECT * EXCLUDE (
    record_id, serial_number, transaction_id, cloud2_account_id, event_time, event_day, from_device
)
FROM reports
