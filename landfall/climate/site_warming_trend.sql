SELECT city, country, latitude, longitude, count(*) AS complete_years, min(year) AS first_year,
    max(year) AS last_year, avg(mean) AS avg_temperature,
    10 * regr_slope(mean, year) AS degrees_per_decade
FROM $complete_years GROUP BY ALL HAVING count(*) >= 5
