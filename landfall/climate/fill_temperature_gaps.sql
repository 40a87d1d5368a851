WITH observed AS (
    SELECT city, country, latitude, longitude, year * 12 + month(reading_date) - 1 AS m,
        avg(averagetemperature) AS mean
    FROM $readings GROUP BY ALL
),
months AS (
    SELECT city, country, latitude, longitude, m, max(mean) AS mean
    FROM (
        SELECT city, country, latitude, longitude, unnest(generate_series(first, last)) AS m
        FROM (
            SELECT city, country, latitude, longitude, min(m) AS first, max(m) AS last
            FROM observed GROUP BY ALL
        )
        UNION ALL BY NAME FROM observed
    )
    GROUP BY ALL
),
framed AS (
    SELECT *, max([m, mean]) FILTER (mean IS NOT NULL) OVER (site ORDER BY m) AS a,
        min([m, mean]) FILTER (mean IS NOT NULL) OVER (site ORDER BY m DESC) AS b
    FROM months WINDOW site AS (PARTITION BY city, country, latitude, longitude)
)
SELECT city, country, latitude, longitude, make_date(m // 12, m % 12 + 1, 1) AS month_start,
    coalesce(mean, a[2] + (b[2] - a[2]) * (m - a[1]) / (b[1] - a[1])) AS temperature,
    mean IS NULL AS interpolated
FROM framed
