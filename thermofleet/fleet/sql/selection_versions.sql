SELECT selection_id, r.* FROM map_selections s,
    (FROM greatest_versions SEMI JOIN registry USING (mac_address)) r
WHERE selection_id NOT IN (SELECT selection_id FROM picked)
    OR r.mac_address IN (SELECT mac_address FROM picked WHERE picked.selection_id = s.selection_id)
