SELECT selection_id, mac_address, count(*) AS entries FROM boxed GROUP BY ALL
