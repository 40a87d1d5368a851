SELECT i94res AS country_of_origin, visatype AS visa_type, count(*) AS arrivals,
    count(stay_days) AS stays, avg(stay_days) AS mean_days,
    list_sort(list(stay_days), 'ASC', 'NULLS LAST')[(stays + 1) // 2] AS median_days,
    list_sort(list(stay_days), 'ASC', 'NULLS LAST')[(9 * stays + 9) // 10] AS p90_days,
    max(stay_days) AS max_days
FROM $trips GROUP BY i94res, visatype
