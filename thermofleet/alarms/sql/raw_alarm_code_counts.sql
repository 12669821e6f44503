SELECT split_part(cell, ' ', 1) AS alarm_code, count(*) AS alarm_count,
    row_number() OVER (ORDER BY alarm_count DESC, alarm_code)::INT AS count_rank
FROM (SELECT unnest([alarm_01, alarm_02, alarm_03, alarm_04]) AS cell FROM reports)
WHERE contains(cell, ' ') GROUP BY alarm_code
