WITH months AS (
    SELECT i94port AS port_id, date_trunc('month', arrival_date)::DATE AS arrival_month,
        count(*) AS arrivals
    FROM $trips WHERE i94port IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL
),
weather AS (
    SELECT upper(trim(city, ' ')) AS place, date_trunc('month', reading_date)::DATE AS month,
        avg(averagetemperature) AS mean
    FROM $readings WHERE country = 'United States' GROUP BY ALL
)
SELECT port_id, arrival_month, arrivals, max(month) AS weather_month,
    arg_max(mean, month) AS temperature
FROM months
LEFT JOIN $port_places USING (port_id)
LEFT JOIN weather ON place = port_city AND month <= arrival_month
GROUP BY ALL
