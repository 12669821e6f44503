SELECT mac_address, max(COLUMNS('^hrs')) FROM main_units GROUP BY ALL
