SELECT dayofweek(arrival_date) + 1 AS dayofweek, count(*) AS arrivals FROM $trips GROUP BY ALL
