WITH trips AS (SELECT arrival_date, departure_date FROM $trips),
days AS (
    SELECT unnest(generate_series(
        min(least(arrival_date, departure_date)), max(greatest(arrival_date, departure_date)),
        INTERVAL 1 DAY))::DATE AS date
    FROM trips
)
SELECT date, $calendar_columns, coalesce(a.n, 0) AS arrivals, coalesce(d.n, 0) AS departures
FROM days
LEFT JOIN (SELECT arrival_date AS date, count(*) AS n FROM trips GROUP BY ALL) a USING (date)
LEFT JOIN (SELECT departure_date AS date, count(*) AS n FROM trips GROUP BY ALL) d USING (date)
