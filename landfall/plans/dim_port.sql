SELECT id AS port_id, port AS port_name FROM port_codes
