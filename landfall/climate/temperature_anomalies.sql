SELECT city, country, latitude, longitude, year, count(*) AS readings,
    avg(anomaly) AS mean_anomaly, max(anomaly) AS max_anomaly
FROM (
    SELECT *, averagetemperature - avg(averagetemperature) OVER (
        PARTITION BY city, country, latitude, longitude, month(reading_date)) AS anomaly
    FROM $readings
)
GROUP BY ALL
