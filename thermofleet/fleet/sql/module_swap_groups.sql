WITH RECURSIVE served AS (
    SELECT DISTINCT mac_address, nullif(trim(prodsern, characters), '') AS serial
    FROM reports, white_space WHERE mac_address IS NOT NULL
),
reached(mac_address, other) AS (
    SELECT mac_address, mac_address FROM served
    UNION
    SELECT reached.mac_address, b.mac_address
    FROM reached JOIN served a ON a.mac_address = other JOIN served b ON a.serial = b.serial
),
members AS (SELECT mac_address, min(other) AS group_id FROM reached GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT mac_address) AS group_modules,
        count(DISTINCT serial) AS group_serials
    FROM members JOIN served USING (mac_address) GROUP BY ALL
) USING (group_id)
