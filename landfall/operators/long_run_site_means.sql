SELECT city, country, latitude, longitude, avg(avg_temperature) AS avg_temperature
FROM $yearly_means GROUP BY ALL
