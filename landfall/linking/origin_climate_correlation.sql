WITH counts AS (
    SELECT i94res AS code, date_trunc('month', arrival_date) AS month, count(*) AS n
    FROM $trips WHERE arrival_date IS NOT NULL GROUP BY ALL
), warmth AS (
    SELECT c.code, c.name, date_trunc('month', reading_date) AS month,
        avg(averagetemperature) AS degrees
    FROM $readings r JOIN $countries c ON upper(trim(r.country, ' ')) = upper(trim(c.name, ' '))
    WHERE c.code IS NOT NULL GROUP BY ALL
), series AS (
    SELECT code, name, degrees, coalesce(n, 0) AS n
    FROM warmth LEFT JOIN counts USING (code, month) WHERE month IN (SELECT month FROM counts)
)
SELECT code AS country_of_origin, name AS country_name, count(*) AS months,
    sum(n)::BIGINT AS arrivals, avg(degrees) AS avg_temperature,
    CASE WHEN max(degrees) - min(degrees) >= 1e-6 AND max(n) > min(n) THEN corr(degrees, n) END
        AS correlation
FROM series GROUP BY ALL HAVING count(*) >= 12
