WITH visits AS (
    SELECT admnum, list_sort(list(DISTINCT arrival_date)) AS days
    FROM $trips WHERE admnum <> 0 AND arrival_date IS NOT NULL GROUP BY admnum
)
SELECT date_trunc('month', days[1])::DATE AS first_month, count(*) AS travellers,
    count(*) FILTER (days[2] - days[1] <= 90) AS back_in_90_days,
    count(*) FILTER (days[2] - days[1] <= 180) AS back_in_180_days,
    count(*) FILTER (days[2] - days[1] <= 365) AS back_in_365_days
FROM visits GROUP BY ALL
