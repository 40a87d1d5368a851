SELECT year(arrival_date) AS year, count(*) AS arrivals FROM $trips GROUP BY ALL
