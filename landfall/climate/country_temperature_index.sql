WITH RECURSIVE fit AS (
    SELECT 1 AS step, *, avg(mean) OVER (PARTITION BY country, year) AS level FROM $complete_years
    UNION ALL
    SELECT step + 1, city, country, latitude, longitude, year, mean,
        avg(mean - site_offset) OVER (PARTITION BY country, year)
    FROM (
        SELECT *,
            avg(mean - level) OVER (PARTITION BY city, country, latitude, longitude) AS site_offset
        FROM fit WHERE step < 10
    )
)
SELECT country, year, count(*) AS sites, avg(mean) AS plain_mean, max(level) AS adjusted_mean
FROM fit WHERE step = 10 GROUP BY country, year
