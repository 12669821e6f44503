SELECT * EXCLUDE (scope, request_id, seq, event_time) FROM filled WHERE scope = 'everything'
