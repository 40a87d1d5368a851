SELECT cicid, i94res::VARCHAR AS i94res, arrival_mode AS i94mode, visa_category AS i94visa
FROM $trips
