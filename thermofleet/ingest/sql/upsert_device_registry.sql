SELECT mac_address, lat, lon, user_email,
    CASE
        WHEN file_name IS NULL THEN 'kept'
        WHEN mac_address IN (SELECT mac_address FROM registry) THEN 'replaced'
        ELSE 'inserted'
    END AS merge_action
FROM (FROM registry_entries UNION ALL BY NAME FROM registry)
WHERE mac_address IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY mac_address
    ORDER BY modified_at DESC NULLS LAST, file_name DESC, entry_index DESC,
        lat NULLS LAST, lon NULLS LAST, user_email NULLS LAST
)
