SELECT mac_address, seq, timestamp_text,
    CASE
        WHEN signal_name IN ('lohtrtmp', 'uphtrtmp', 'ambientt', 'evaptemp', 'suctiont', 'disctemp')
            THEN 'temperature'
        WHEN signal_name IN ('comp_rly', 'heatctrl', 'fan_ctrl', 'shutoffv', 'hotwater')
            THEN 'operations'
        WHEN signal_name IN ('whtrcnfg', 'whtrenab', 'whtrmode') THEN 'config'
    END AS signal_group,
    signal_name, signal_value
FROM filled_signals WHERE scope = 'trailing range' AND signal_group IS NOT NULL
