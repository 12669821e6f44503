SELECT * EXCLUDE (
    scope, request_id, event_time, record_id, serial_number, transaction_id, cloud2_account_id
)
FROM filled WHERE scope = 'standard range'
