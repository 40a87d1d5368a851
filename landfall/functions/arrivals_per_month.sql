SELECT month(arrival_date) AS month, count(*) AS arrivals FROM $trips GROUP BY ALL
