SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'text'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number'
    END AS value_kind,
    count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
    field_name IN (
        '_id', 'mac_address', 'device_base_address', 'timestamp', 'transactionId',
        'serial_number', 'cloud2_account_id', 'SYSCLOUD', 'COMP_RLY', 'HEATCTRL', 'FAN_CTRL',
        'WHTRENAB', 'WHTRCNFG', 'WHTRMODE', 'SHUTOFFV', 'SHUTOPEN', 'SHUTCLOS', 'UNITTYPE',
        'DRESOVER', 'WHTRSETP', 'ANODESTS', 'HOTWATER', 'LOELSIZE', 'UPELSIZE', 'SW_VERSN',
        'PRODSERN', 'PRODDESC', 'PRODMODN', 'SUCTIONT', 'DISCTEMP', 'I_RMSVAL', 'SECCOUNT',
        'AMBIENTT', 'EVAPTEMP', 'EXACTUAL', 'LOHTRTMP', 'UPHTRTMP', 'POWRWATT', 'TOTALKWH',
        'ANODEA2D', 'HRSHIFAN', 'HRSLOFAN', 'HRSLOHTR', 'HRSUPHTR', 'HRS_COMP', 'ALARM_01',
        'ALARM_02', 'ALARM_03', 'ALARM_04'
    ) AS in_schema
FROM message_fields GROUP BY ALL
