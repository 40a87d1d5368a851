SELECT year, country, count(*) AS sites, count(avg_temperature) AS sites_with_mean,
    avg(avg_temperature) AS avg_temperature
FROM $yearly_means GROUP BY year, country
