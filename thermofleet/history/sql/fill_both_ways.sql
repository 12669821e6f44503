SELECT record_id, mac_address, device_base_address, timestamp_text,
    loelsize, upelsize, sw_versn, prodsern, proddesc, prodmodn
FROM filled WHERE scope = 'everything'
