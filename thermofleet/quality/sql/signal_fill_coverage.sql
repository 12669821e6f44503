WITH cells AS (
    SELECT *, count(cell) OVER (
        PARTITION BY mac_address, device_base_address, signal_name ORDER BY tick
    ) AS known_so_far
    FROM (
        SELECT mac_address, device_base_address, tick, COLUMNS([
            'comp_rly', 'heatctrl', 'fan_ctrl', 'whtrenab', 'whtrcnfg', 'whtrmode', 'shutoffv',
            'shutopen', 'shutclos', 'unittype', 'whtrsetp', 'anodests', 'hotwater', 'loelsize',
            'upelsize', 'sw_versn', 'prodsern', 'proddesc', 'prodmodn', 'suctiont', 'disctemp',
            'i_rmsval', 'seccount', 'ambientt', 'evaptemp', 'exactual', 'lohtrtmp', 'uphtrtmp',
            'powrwatt', 'totalkwh', 'anodea2d', 'hrshifan', 'hrslofan', 'hrslohtr', 'hrsuphtr',
            'hrs_comp'
        ])::VARCHAR
        FROM in_series
    ) UNPIVOT INCLUDE NULLS (
        cell FOR signal_name IN (COLUMNS(* EXCLUDE (mac_address, device_base_address, tick)))
    )
),
stretches AS (
    SELECT mac_address, device_base_address, signal_name, known_so_far,
        count(*) - count(cell) AS gap
    FROM cells GROUP BY ALL
)
SELECT mac_address, device_base_address, signal_name, max(known_so_far) AS known_rows,
    if(
        regexp_matches(signal_name, 'elsize$|^sw_versn$|^prod') AND known_rows > 0,
        sum(gap),
        sum(if(known_so_far > 0, gap, 0))
    )::BIGINT AS filled_rows,
    sum(gap)::BIGINT - filled_rows AS missing_rows, max(gap) AS longest_gap
FROM stretches GROUP BY mac_address, device_base_address, signal_name
