WITH RECURSIVE reached(mac_address, other) AS (
    SELECT mac_address, mac_address FROM places
    UNION
    SELECT reached.mac_address, distances.other
    FROM reached JOIN distances ON distances.mac_address = reached.other AND distance_km <= 2
)
SELECT mac_address, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL
