SELECT * FROM latest_messages
