SELECT * FROM greatest_versions SEMI JOIN registry USING (mac_address)
