SELECT cicid, arrival_date, departure_date, i94bir, biryear,
    concat_ws(',',
        CASE WHEN cicid IS NULL THEN 'no_cicid' END,
        CASE WHEN arrival_date IS NULL THEN 'no_arrival' END,
        CASE WHEN departure_date < arrival_date THEN 'departure_first' END,
        CASE WHEN NOT (isfinite(i94bir) AND i94bir BETWEEN 0 AND 120) THEN 'age' END,
        CASE WHEN isfinite(i94bir) AND isfinite(biryear)
            AND abs(biryear + i94bir - year(arrival_date)) > 1 THEN 'birth_year' END) AS reasons
FROM $trips
WHERE reasons <> ''
