SELECT mac_address, device_base_address, max(event_time) AS last_seen, arg_max(COLUMNS([
    'comp_rly', 'heatctrl', 'fan_ctrl', 'whtrenab', 'whtrcnfg', 'whtrmode', 'shutoffv',
    'shutopen', 'shutclos', 'unittype', 'dresover', 'whtrsetp', 'anodests', 'hotwater',
    'loelsize', 'upelsize', 'sw_versn', 'prodsern', 'proddesc', 'prodmodn', 'suctiont',
    'disctemp', 'i_rmsval', 'seccount', 'ambientt', 'evaptemp', 'exactual', 'lohtrtmp',
    'uphtrtmp', 'powrwatt', 'totalkwh', 'anodea2d', 'hrshifan', 'hrslofan', 'hrslohtr',
    'hrsuphtr', 'hrs_comp', 'alarm_01', 'alarm_02', 'alarm_03', 'alarm_04'
]), tick)
FROM in_series WHERE from_device AND event_time < '2024-03-01' GROUP BY ALL
