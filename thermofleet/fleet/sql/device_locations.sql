SELECT mac_address, lat, lon, user_email || '</br>' || mac_address AS label FROM registry
