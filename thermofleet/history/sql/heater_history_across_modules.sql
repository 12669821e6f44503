WITH with_serial AS (
    SELECT *, coalesce(
        last_value(serial IGNORE NULLS) OVER (series ORDER BY tick),
        arg_min(serial, tick) OVER series
    ) AS heater_serial
    FROM (SELECT *, nullif(trim(prodsern, characters), '') AS serial FROM heaters, white_space)
    WHERE event_time IS NOT NULL
    WINDOW series AS (PARTITION BY mac_address, device_base_address)
),
lives AS (
    SELECT *, row_number() OVER life AS seq,
        (mac_address, device_base_address)
            IS DISTINCT FROM lag((mac_address, device_base_address)) OVER life AS moved
    FROM with_serial WHERE heater_serial IS NOT NULL
    WINDOW life AS (PARTITION BY heater_serial ORDER BY tick)
)
SELECT heater_serial, seq, count_if(moved) OVER earlier AS stint, record_id, mac_address,
    device_base_address, event_time, dresover, alarm_01, alarm_02, alarm_03, alarm_04,
    last_value(COLUMNS([
        'comp_rly', 'heatctrl', 'fan_ctrl', 'whtrenab', 'whtrcnfg', 'whtrmode', 'shutoffv',
        'shutopen', 'shutclos', 'unittype', 'whtrsetp', 'anodests', 'hotwater'
    ]) IGNORE NULLS) OVER earlier,
    coalesce(
        last_value(COLUMNS('elsize$|^sw_versn$|^prod') IGNORE NULLS) OVER earlier,
        last_value(COLUMNS('elsize$|^sw_versn$|^prod') IGNORE NULLS) OVER later
    ),
    coalesce(
        COLUMNS(m.* EXCLUDE (id)),
        last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
        + (
            last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER later
            - last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
        )
        * (seq - max(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, seq)) OVER earlier)
        / (
            min(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, seq)) OVER later
            - max(if(COLUMNS(m.* EXCLUDE (id)) IS NULL, NULL, seq)) OVER earlier
        ),
        last_value(COLUMNS(m.* EXCLUDE (id)) IGNORE NULLS) OVER earlier
    )
FROM lives JOIN (
    SELECT record_id AS id,
        suctiont, disctemp, i_rmsval, seccount, ambientt, evaptemp, exactual, lohtrtmp, uphtrtmp,
        powrwatt, totalkwh, anodea2d, hrshifan, hrslofan, hrslohtr, hrsuphtr, hrs_comp
    FROM reports
) AS m ON id = record_id
WINDOW
    earlier AS (PARTITION BY heater_serial ORDER BY seq),
    later AS (PARTITION BY heater_serial ORDER BY seq DESC)
