WITH metered AS (FROM main_units WHERE powrwatt IS NOT NULL)
SELECT mac_address, count(*) AS override_reports, avg(powrwatt) AS override_watts,
    count(usual) AS compared_reports, avg(usual) AS usual_watts,
    avg(usual - powrwatt) AS saved_watts
FROM (
    SELECT *, (
        SELECT avg(other.powrwatt) FROM metered other
        WHERE other.mac_address = own.mac_address AND coalesce(other.dresover, 0) = 0
            AND hour(other.event_time) = hour(own.event_time) AND other.event_day != own.event_day
    ) AS usual
    FROM metered own WHERE dresover != 0
)
GROUP BY ALL
