WITH levels AS (
    SELECT mac_address, avg(ambientt) AS ambient FROM main_units
    WHERE ambientt IS NOT NULL GROUP BY ALL
)
SELECT own.mac_address,
    row_number() OVER (PARTITION BY own.mac_address ORDER BY distance_km, other)::INT
        AS neighbour_rank,
    other AS neighbour_mac, distance_km, own.ambient AS own_ambient,
    near.ambient AS neighbour_ambient
FROM distances JOIN levels own USING (mac_address) JOIN levels near ON near.mac_address = other
WHERE other != own.mac_address AND distance_km <= 25
QUALIFY neighbour_rank <= 5
