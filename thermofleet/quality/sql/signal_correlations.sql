SELECT a.mac_address, a.signal_name AS signal_a, b.signal_name AS signal_b, count(*) AS n,
    CASE WHEN count(DISTINCT a.signal_value) > 1 AND count(DISTINCT b.signal_value) > 1
        THEN corr(a.signal_value, b.signal_value)
    END AS correlation
FROM temperatures a JOIN temperatures b ON a.record_id = b.record_id
WHERE a.device_base_address = 4736 AND a.signal_name < b.signal_name
GROUP BY ALL
