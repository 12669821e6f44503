WITH measured AS (
    SELECT record_id AS id,
        suctiont, disctemp, i_rmsval, seccount, ambientt, evaptemp, exactual, lohtrtmp, uphtrtmp,
        powrwatt, totalkwh, anodea2d, hrshifan, hrslofan, hrslohtr, hrsuphtr, hrs_comp
    FROM reports
),
placed AS (
    SELECT record_id, mac_address, device_base_address, event_time, epoch_us(event_time) AS t,
        if(mac_address IS NULL OR device_base_address IS NULL OR t IS NULL, record_id, NULL)
            AS stray
    FROM reports
)
SELECT record_id, mac_address, device_base_address, event_time, coalesce(
    COLUMNS(m.* EXCLUDE (id)),
    last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
    + (
        last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER later
        - last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
    )
    * (t - max(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, t)) OVER earlier)
    / nullif(
        min(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, t)) OVER later
        - max(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, t)) OVER earlier,
        0
    ),
    last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
)
FROM placed JOIN measured m ON id = record_id
WINDOW
    earlier AS (PARTITION BY mac_address, device_base_address, stray ORDER BY t, record_id),
    later AS (PARTITION BY mac_address, device_base_address, stray ORDER BY t DESC, record_id DESC)
