SELECT record_id, mac_address, device_base_address, timestamp_text,
    suctiont, disctemp, i_rmsval, seccount, ambientt, evaptemp, exactual, lohtrtmp, uphtrtmp,
    powrwatt, totalkwh, anodea2d, hrshifan, hrslofan, hrslohtr, hrsuphtr, hrs_comp
FROM filled WHERE scope = 'everything'
