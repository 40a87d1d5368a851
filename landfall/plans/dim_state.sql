SELECT code AS state_id, state AS state_name FROM state_codes
