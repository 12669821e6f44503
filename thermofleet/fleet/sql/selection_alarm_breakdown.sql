SELECT selection_id, alarm_text, count(*) AS alarm_count,
    count(*) / sum(count(*)) OVER (PARTITION BY selection_id) AS share
FROM map_selections s, (FROM alarm_cells WHERE device_base_address = 4736) r
WHERE selection_id NOT IN (SELECT selection_id FROM picked)
    OR r.mac_address IN (SELECT mac_address FROM picked WHERE picked.selection_id = s.selection_id)
GROUP BY selection_id, alarm_text
