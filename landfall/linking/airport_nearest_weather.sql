WITH airports AS (
    SELECT DISTINCT ident, latitude_deg, longitude_deg FROM airport_codes
    WHERE ident IS NOT NULL AND abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
),
points AS (
    SELECT DISTINCT latitude, longitude,
        TRY_CAST(latitude[:-2] AS DOUBLE) * if(latitude LIKE '%S', -1, 1) AS north,
        TRY_CAST(longitude[:-2] AS DOUBLE) * if(longitude LIKE '%W', -1, 1) AS east
    FROM city_temperatures
    WHERE regexp_full_match(latitude, '\d+(\.\d+)?[NS]') AND abs(north) <= 90
        AND regexp_full_match(longitude, '\d+(\.\d+)?[EW]') AND abs(east) <= 180
),
nearest AS (
    SELECT ident, latitude_deg, longitude_deg, latitude, longitude,
        2 * 6371 * asin(sqrt(least(1, sin(radians(north - latitude_deg) / 2) ** 2
            + cos(radians(north)) * cos(radians(latitude_deg))
                * sin(radians(east - longitude_deg) / 2) ** 2))) AS distance_km
    FROM airports JOIN points ON north BETWEEN latitude_deg - 2 AND latitude_deg + 2
    WHERE distance_km <= 200
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ident, latitude_deg, longitude_deg
        ORDER BY round(distance_km, 9), latitude, longitude)
)
SELECT * FROM airports LEFT JOIN nearest USING (ident, latitude_deg, longitude_deg)
