WITH readings AS (SELECT * FROM $readings),
years AS (
    SELECT city, country, latitude, longitude, year, count(reading_date) AS readings,
        list_distinct(list(month(reading_date))) AS months
    FROM (
        SELECT city, country, latitude, longitude, unnest(generate_series(first, last)) AS year
        FROM (
            SELECT city, country, latitude, longitude, min(year) AS first, max(year) AS last
            FROM readings GROUP BY ALL
        )
        UNION ALL BY NAME FROM readings
    )
    GROUP BY ALL
)
SELECT city, country, latitude, longitude, year, len(months)::INT AS months_present, readings,
    array_to_string([m FOR m IN range(1, 13) IF m NOT IN months], ',') AS missing_months
FROM years WHERE len(months) < 12
