SELECT * EXCLUDE (reading_date) FROM $dated_temperatures
