SELECT mac_address, seq, timestamp_text, comp_rly FROM filled WHERE scope = 'standard range'
