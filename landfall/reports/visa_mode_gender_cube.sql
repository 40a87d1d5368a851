SELECT grouping(visa_category, arrival_mode, gender)::INT AS totalled,
    visa_category, arrival_mode, gender, count(*) AS arrivals,
    avg(i94bir) FILTER (isfinite(i94bir) AND i94bir BETWEEN 0 AND 120) AS avg_age
FROM $trips
GROUP BY CUBE (visa_category, arrival_mode, gender)
HAVING count(*) > 0
