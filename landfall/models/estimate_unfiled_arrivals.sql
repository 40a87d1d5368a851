WITH filings AS (
    SELECT arrival_date, DATE '2017-06-30' - arrival_date AS age, dtadfile - arrival_date AS waited
    FROM $trips
), recent AS (
    SELECT arrival_date, age, count(*) FILTER (waited <= age) AS filed, count(*) AS eventual
    FROM filings WHERE age BETWEEN 0 AND 179 GROUP BY ALL
), rated AS (
    SELECT *, (
        SELECT avg(coalesce(f.waited <= r.age, false)::INT) FROM filings f
        WHERE f.age >= 180 AND coalesce(f.waited <= f.age, true)) AS completeness
    FROM recent r
)
SELECT arrival_date, filed, completeness, filed / nullif(completeness, 0) AS estimate, eventual
FROM rated
