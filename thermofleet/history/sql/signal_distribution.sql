SELECT mac_address, comp_rly AS signal_value, count(*) AS n
FROM filled WHERE scope = 'standard range' AND comp_rly IS NOT NULL GROUP BY ALL
