SELECT day(arrival_date) AS day, count(*) AS arrivals FROM $trips GROUP BY ALL
