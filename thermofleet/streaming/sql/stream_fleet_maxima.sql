SELECT mac_address, device_base_address, max(sw_versn) AS software_version, max(COLUMNS('^hrs')),
    count(*) AS reports
FROM heaters GROUP BY ALL
