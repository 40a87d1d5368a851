SELECT f.*, c.name AS country_name, p.name AS port_full_name, s.name AS state_name,
    t.year AS arrival_year, t.quarter AS arrival_quarter, t.month AS arrival_month,
    t.day AS arrival_day, t.dayofweek AS arrival_dayofweek, t.weekofyear AS arrival_weekofyear
FROM $fact f
LEFT JOIN $countries c ON c.code = f.country_of_origin
LEFT JOIN $ports p ON p.code = f.port_name
LEFT JOIN $states s ON s.code = f.destination_state
LEFT JOIN $dim_time t ON t.date = f.arrival_date
