SELECT quarter(arrival_date) AS quarter, count(*) AS arrivals FROM $trips GROUP BY ALL
