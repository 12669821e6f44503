SELECT request_id, seq, mac_address, signal_name, timestamp_text, signal_value
FROM filled_signals SEMI JOIN history_requests USING (request_id, signal_name)
