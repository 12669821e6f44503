SELECT * EXCLUDE (
    event_time, event_day, from_device, alarm_texts, alarm_codes, sends_registers, tick
)
FROM stripped
