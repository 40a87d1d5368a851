WITH site_years AS (
    SELECT city, latitude, longitude, year, avg(averagetemperature) AS mean
    FROM $readings WHERE country = 'United States' GROUP BY ALL
),
matched AS (
    SELECT city, state_code, residents, coalesce(sites, 0) AS sites,
        count(*) OVER (PARTITION BY city) AS namesakes, mean
    FROM $cities LEFT JOIN (
        SELECT city, count(DISTINCT (latitude, longitude)) AS sites, avg(mean) AS mean
        FROM site_years GROUP BY city
    ) USING (city)
)
SELECT * EXCLUDE (mean),
    CASE sites * namesakes WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status,
    CASE WHEN status = 'unique' THEN mean END AS avg_temperature
FROM matched
