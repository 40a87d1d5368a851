SELECT DISTINCT arrival_date AS date FROM $trips
