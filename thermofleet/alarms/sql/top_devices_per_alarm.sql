SELECT alarm_code,
    row_number() OVER (PARTITION BY alarm_code ORDER BY count(*) DESC, mac_address)::INT
        AS count_rank,
    mac_address, count(*) AS alarm_count,
    count(*) / sum(count(*)) OVER (PARTITION BY alarm_code) AS share,
    (SELECT min(user_email) FROM registry r WHERE r.mac_address = c.mac_address) AS user_email
FROM main_alarm_cells c GROUP BY alarm_code, mac_address
QUALIFY count_rank <= 10
