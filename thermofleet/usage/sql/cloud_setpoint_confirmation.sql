SELECT w.record_id, w.mac_address, w.device_base_address, w.whtrsetp, w.event_time AS written_at,
    arg_min(echo.record_id, echo.tick) AS confirmed_by,
    min(epoch_us(echo.event_time) - epoch_us(w.event_time)) / 1e6 AS delay_seconds
FROM in_series w LEFT JOIN (FROM in_series WHERE from_device) echo
    ON echo.mac_address = w.mac_address AND echo.device_base_address = w.device_base_address
    AND echo.whtrsetp = w.whtrsetp
    AND echo.event_time > w.event_time AND echo.event_time <= w.event_time + INTERVAL 1 HOUR
WHERE starts_with(w.transaction_id, 'CLOUD') AND w.event_time IS NOT NULL AND w.whtrsetp IS NOT NULL
GROUP BY ALL
