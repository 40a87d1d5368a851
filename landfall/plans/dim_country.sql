SELECT code::VARCHAR AS country_id, i94ctry AS country_name FROM country_codes
