SELECT f.sw_versn AS software_version, count(*) AS observations,
    count(*) FILTER (len(alarm_texts) > 0) AS alarmed, alarmed / observations AS alarm_rate,
    count(DISTINCT f.mac_address) AS modules,
    count(DISTINCT f.mac_address) FILTER (len(alarm_texts) > 0) AS alarmed_modules
FROM heaters JOIN filled f USING (record_id)
WHERE scope = 'everything' AND sends_registers GROUP BY f.sw_versn
