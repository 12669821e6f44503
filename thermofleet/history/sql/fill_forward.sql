SELECT record_id, mac_address, device_base_address, timestamp_text,
    comp_rly, heatctrl, fan_ctrl, whtrenab, whtrcnfg, whtrmode, shutoffv, shutopen, shutclos,
    unittype, whtrsetp, anodests, hotwater
FROM filled WHERE scope = 'everything'
