SELECT event_day, alarm_code, count(*) AS alarm_count, count(DISTINCT mac_address) AS modules,
    (SELECT count(DISTINCT mac_address) FROM main_units u WHERE u.event_day = c.event_day)
        AS reporting_modules,
    (
        SELECT count(DISTINCT mac_address) FROM main_alarm_cells w
        WHERE w.alarm_code = c.alarm_code AND w.event_day BETWEEN c.event_day - 6 AND c.event_day
    ) AS modules_7d
FROM main_alarm_cells c WHERE event_day IS NOT NULL GROUP BY event_day, alarm_code
