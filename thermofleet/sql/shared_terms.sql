WITH
-- Reports with NaN as null, and with their event time in UTC where it is readable.
reports AS (
    SELECT * REPLACE (
        nullif(whtrsetp, 'NaN') AS whtrsetp, nullif(anodests, 'NaN') AS anodests,
        nullif(hotwater, 'NaN') AS hotwater, nullif(suctiont, 'NaN') AS suctiont,
        nullif(disctemp, 'NaN') AS disctemp, nullif(i_rmsval, 'NaN') AS i_rmsval,
        nullif(seccount, 'NaN') AS seccount, nullif(ambientt, 'NaN') AS ambientt,
        nullif(evaptemp, 'NaN') AS evaptemp, nullif(exactual, 'NaN') AS exactual,
        nullif(lohtrtmp, 'NaN') AS lohtrtmp, nullif(uphtrtmp, 'NaN') AS uphtrtmp,
        nullif(powrwatt, 'NaN') AS powrwatt, nullif(totalkwh, 'NaN') AS totalkwh,
        nullif(anodea2d, 'NaN') AS anodea2d, nullif(hrshifan, 'NaN') AS hrshifan,
        nullif(hrslofan, 'NaN') AS hrslofan, nullif(hrslohtr, 'NaN') AS hrslohtr,
        nullif(hrsuphtr, 'NaN') AS hrsuphtr, nullif(hrs_comp, 'NaN') AS hrs_comp
    ),
    CASE WHEN regexp_full_match(
        timestamp_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN
        try_cast(regexp_replace(timestamp_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(timestamp_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
        + coalesce(try_cast(regexp_extract(timestamp_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END AS event_time,
    event_time::DATE AS event_day,
    coalesce(transaction_id < 'CLOUD', false) AS from_device
    FROM telemetry
),
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM unnest(
        range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288]
    ) AS codes(code)
),
-- Reports with stripped registers, and their place in time order.
stripped AS (
    SELECT *,
        [t FOR t IN [alarm_01, alarm_02, alarm_03, alarm_04] IF t != ''] AS alarm_texts,
        list_distinct([split_part(t, ' ', 1) FOR t IN alarm_texts]) AS alarm_codes,
        coalesce(alarm_01, alarm_02, alarm_03, alarm_04) IS NOT NULL AS sends_registers,
        row_number() OVER (ORDER BY event_time NULLS FIRST, record_id) AS tick
    FROM (
        SELECT reports.* REPLACE (
            trim(alarm_01, characters) AS alarm_01, trim(alarm_02, characters) AS alarm_02,
            trim(alarm_03, characters) AS alarm_03, trim(alarm_04, characters) AS alarm_04
        )
        FROM reports, white_space
    )
),
in_series AS (FROM stripped WHERE mac_address IS NOT NULL AND device_base_address IS NOT NULL),
heaters AS (FROM in_series WHERE device_base_address BETWEEN 4736 AND 4767),
main_units AS (FROM in_series WHERE device_base_address = 4736),
alarm_cells AS (
    SELECT *, split_part(alarm_text, ' ', 1) AS alarm_code
    FROM (SELECT *, unnest(alarm_texts) AS alarm_text FROM stripped)
),
main_alarm_cells AS (FROM alarm_cells WHERE device_base_address = 4736 AND mac_address IS NOT NULL),
-- One row per known raw number of a series.
readings AS (
    UNPIVOT (
        SELECT record_id, mac_address, device_base_address, event_time, from_device, tick,
            comp_rly, heatctrl, fan_ctrl, whtrcnfg, whtrenab, whtrmode, shutoffv, dresover,
            whtrsetp, anodests, hotwater, suctiont, disctemp, i_rmsval, seccount, ambientt,
            evaptemp, exactual, lohtrtmp, uphtrtmp, powrwatt, totalkwh, anodea2d, hrshifan,
            hrslofan, hrslohtr, hrsuphtr, hrs_comp
        FROM in_series
    )
    ON COLUMNS(
        * EXCLUDE (record_id, mac_address, device_base_address, event_time, from_device, tick)
    )
    INTO NAME signal_name VALUE signal_value
),
temperatures AS (
    FROM readings
    WHERE signal_name IN ('lohtrtmp', 'uphtrtmp', 'ambientt', 'evaptemp', 'suctiont', 'disctemp')
),
controls(signal_name) AS (
    SELECT unnest([
        'comp_rly', 'heatctrl', 'fan_ctrl', 'whtrcnfg', 'whtrenab', 'whtrmode', 'shutoffv',
        'dresover'
    ])
),
numeric_signals(signal_name) AS (
    SELECT unnest([
        'whtrsetp', 'anodests', 'hotwater', 'suctiont', 'disctemp', 'i_rmsval', 'seccount',
        'ambientt', 'evaptemp', 'exactual', 'lohtrtmp', 'uphtrtmp', 'powrwatt', 'totalkwh',
        'anodea2d', 'hrslohtr'
    ])
),
-- The sets of reports that are filled apart from one another.
scoped AS (
    SELECT 'everything' AS scope, NULL::BIGINT AS request_id, * FROM stripped
    UNION ALL
    SELECT 'standard range', NULL, * FROM main_units
    WHERE from_device AND timestamp_text > '2024-01-05' AND timestamp_text < '2024-01-25'
    UNION ALL
    SELECT 'trailing range', NULL, * FROM main_units
    WHERE from_device AND timestamp_text > '2024-01-14' AND timestamp_text < '2024-02-26'
    UNION ALL
    SELECT 'request', request_id, main_units.*
    FROM main_units JOIN history_requests USING (mac_address)
    WHERE from_device AND timestamp_text > start_date[:10] AND timestamp_text < end_date[:10]
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY scope, series ORDER BY tick) AS seq
    FROM (
        SELECT *, row(
            request_id, mac_address, device_base_address,
            if(mac_address IS NULL OR device_base_address IS NULL, record_id, NULL)
        ) AS series
        FROM scoped
    )
),
interpolated AS (
    SELECT scope, request_id, record_id, coalesce(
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
    FROM numbered JOIN (
        SELECT record_id AS id,
            suctiont, disctemp, i_rmsval, seccount, ambientt, evaptemp, exactual, lohtrtmp,
            uphtrtmp, powrwatt, totalkwh, anodea2d, hrshifan, hrslofan, hrslohtr, hrsuphtr,
            hrs_comp
        FROM reports
    ) AS m ON id = record_id
    WINDOW
        earlier AS (PARTITION BY scope, series ORDER BY seq),
        later AS (PARTITION BY scope, series ORDER BY seq DESC)
),
carried AS (
    SELECT
        scope, request_id, record_id, seq, event_time, mac_address, device_base_address,
        timestamp_text, transaction_id, serial_number, cloud2_account_id, syscloud, dresover,
        alarm_01, alarm_02, alarm_03, alarm_04,
        last_value(COLUMNS([
            'comp_rly', 'heatctrl', 'fan_ctrl', 'whtrenab', 'whtrcnfg', 'whtrmode', 'shutoffv',
            'shutopen', 'shutclos', 'unittype', 'whtrsetp', 'anodests', 'hotwater'
        ]) IGNORE NULLS) OVER earlier,
        coalesce(
            last_value(COLUMNS('elsize$|^sw_versn$|^prod') IGNORE NULLS) OVER earlier,
            last_value(COLUMNS('elsize$|^sw_versn$|^prod') IGNORE NULLS) OVER later
        )
    FROM numbered
    WINDOW
        earlier AS (PARTITION BY scope, series ORDER BY seq),
        later AS (PARTITION BY scope, series ORDER BY seq DESC)
),
filled AS (
    SELECT c.*, i.* EXCLUDE (scope, request_id, record_id)
    FROM carried c JOIN interpolated i
    ON c.scope = i.scope AND c.record_id = i.record_id
        AND c.request_id IS NOT DISTINCT FROM i.request_id
),
-- One row per filled report and selectable signal, known or not.
filled_signals AS (
    FROM filled UNPIVOT INCLUDE NULLS (signal_value FOR signal_name IN (
        comp_rly, heatctrl, fan_ctrl, whtrcnfg, whtrenab, whtrmode, shutoffv, dresover, whtrsetp,
        anodests, hotwater, suctiont, disctemp, i_rmsval, seccount, ambientt, evaptemp, exactual,
        lohtrtmp, uphtrtmp, powrwatt, totalkwh, anodea2d, hrslohtr
    ))
),
greatest_versions AS (
    SELECT mac_address, max(sw_versn) AS software_version
    FROM heaters GROUP BY mac_address, device_base_address
),
registry AS (SELECT * REPLACE (nullif(lat, 'NaN') AS lat, nullif(lon, 'NaN') AS lon) FROM devices),
places AS (
    SELECT DISTINCT ON (mac_address) mac_address, lat, lon FROM registry
    WHERE mac_address IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY mac_address, lat, lon
),
distances AS (
    SELECT a.mac_address, b.mac_address AS other, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_km
    FROM places a, places b
),
boxed AS (
    SELECT selection_id, mac_address FROM map_selections, registry
    WHERE mac_address IS NOT NULL
        AND NOT isnan(abs(bounds.south) + abs(bounds.north) + abs(bounds.west) + abs(bounds.east))
        AND lat BETWEEN bounds.south AND bounds.north
        AND if(
            bounds.west > bounds.east,
            lon >= bounds.west OR lon <= bounds.east,
            lon BETWEEN bounds.west AND bounds.east
        )
),
clicked AS (
    SELECT DISTINCT selection_id, string_split(point_label, '</br>')[2] AS mac_address
    FROM (SELECT selection_id, unnest(point_labels) AS point_label FROM map_selections)
    WHERE mac_address IS NOT NULL
),
picked AS (FROM clicked UNION FROM boxed),
-- One row per top-level field of each distinct message that is a JSON object.
message_fields AS (
    SELECT message_id, received_at, field.key AS field_name, field.type AS kind,
        field.value ->> '$' AS content
    FROM (
        SELECT DISTINCT message_id, received_at,
            if(json_valid(payload), payload, NULL)::JSON AS document
        FROM report_messages
    ), json_each(document) AS field
    WHERE json_type(document) = 'OBJECT'
    QUALIFY field.id = max(field.id) OVER (PARTITION BY message_id, field.key)
),
valid_messages AS (
    SELECT message_id, received_at,
        texts['_id'] AS record_id, texts['mac_address'] AS mac_address,
        integers['device_base_address'] AS device_base_address,
        texts['timestamp'] AS timestamp_text, texts['transactionId'] AS transaction_id,
        texts['serial_number'] AS serial_number, texts['cloud2_account_id'] AS cloud2_account_id,
        texts['SYSCLOUD'] AS syscloud, integers['COMP_RLY'] AS comp_rly,
        integers['HEATCTRL'] AS heatctrl, integers['FAN_CTRL'] AS fan_ctrl,
        integers['WHTRENAB'] AS whtrenab, integers['WHTRCNFG'] AS whtrcnfg,
        integers['WHTRMODE'] AS whtrmode, integers['SHUTOFFV'] AS shutoffv,
        integers['SHUTOPEN'] AS shutopen, integers['SHUTCLOS'] AS shutclos,
        integers['UNITTYPE'] AS unittype, integers['DRESOVER'] AS dresover,
        numbers['WHTRSETP'] AS whtrsetp, numbers['ANODESTS'] AS anodests,
        numbers['HOTWATER'] AS hotwater, texts['LOELSIZE'] AS loelsize,
        texts['UPELSIZE'] AS upelsize, texts['SW_VERSN'] AS sw_versn,
        texts['PRODSERN'] AS prodsern, texts['PRODDESC'] AS proddesc,
        texts['PRODMODN'] AS prodmodn, numbers['SUCTIONT'] AS suctiont,
        numbers['DISCTEMP'] AS disctemp, numbers['I_RMSVAL'] AS i_rmsval,
        numbers['SECCOUNT'] AS seccount, numbers['AMBIENTT'] AS ambientt,
        numbers['EVAPTEMP'] AS evaptemp, numbers['EXACTUAL'] AS exactual,
        numbers['LOHTRTMP'] AS lohtrtmp, numbers['UPHTRTMP'] AS uphtrtmp,
        numbers['POWRWATT'] AS powrwatt, numbers['TOTALKWH'] AS totalkwh,
        numbers['ANODEA2D'] AS anodea2d, numbers['HRSHIFAN'] AS hrshifan,
        numbers['HRSLOFAN'] AS hrslofan, numbers['HRSLOHTR'] AS hrslohtr,
        numbers['HRSUPHTR'] AS hrsuphtr, numbers['HRS_COMP'] AS hrs_comp,
        texts['ALARM_01'] AS alarm_01, texts['ALARM_02'] AS alarm_02,
        texts['ALARM_03'] AS alarm_03, texts['ALARM_04'] AS alarm_04
    FROM (
        SELECT message_id, received_at,
            map(list(field_name), list(if(kind = 'VARCHAR', content, NULL))) AS texts,
            map(list(field_name), list(if(kind LIKE '%INT', try_cast(content AS INT), NULL)))
                AS integers,
            map(list(field_name), list(if(kind != 'VARCHAR', try_cast(content AS DOUBLE), NULL)))
                AS numbers
        FROM message_fields GROUP BY ALL
    )
    WHERE record_id IS NOT NULL
),
latest_messages AS (
    SELECT DISTINCT ON (record_id) * FROM valid_messages
    ORDER BY record_id, received_at DESC, message_id DESC
),
registry_entries AS (
    SELECT file_name, modified_at, entry_index,
        if(json_type(entry, 'mac_address') = 'VARCHAR', entry ->> 'mac_address', NULL)
            AS mac_address,
        if(json_type(entry, 'lat') != 'VARCHAR', try_cast(entry ->> 'lat' AS DOUBLE), NULL) AS lat,
        if(json_type(entry, 'long') != 'VARCHAR', try_cast(entry ->> 'long' AS DOUBLE), NULL)
            AS lon,
        if(json_type(entry, 'user') = 'VARCHAR', entry ->> 'user', NULL) AS user_email
    FROM (
        SELECT file_name, modified_at, unnest(entries) AS entry,
            (generate_subscripts(entries, 1) - 1)::INT AS entry_index
        FROM (
            SELECT *, json_extract(
                if(json_valid(file_text), file_text, NULL), '$.field_test_user_info[*]'
            ) AS entries
            FROM registry_files
        )
    )
    WHERE json_type(entry) = 'OBJECT'
)
