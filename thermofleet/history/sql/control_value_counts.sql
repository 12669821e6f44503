SELECT mac_address, signal_name, signal_value::INT AS signal_value, count(*) AS n
FROM filled_signals SEMI JOIN controls USING (signal_name)
WHERE scope = 'standard range' AND signal_value IS NOT NULL
GROUP BY ALL
