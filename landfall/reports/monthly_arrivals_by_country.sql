WITH counts AS (
    SELECT i94res, year(arrival_date) AS year, month(arrival_date) AS month, count(*) AS n
    FROM $trips WHERE arrival_date IS NOT NULL GROUP BY ALL
)
SELECT m.i94res AS country_of_origin, m.year, m.month, c.name AS country_name, m.n AS arrivals,
    m.n / sum(m.n) OVER (PARTITION BY m.year, m.month) AS month_share,
    coalesce(p.n, 0) AS prior_year_arrivals, m.n / p.n AS growth_factor
FROM counts m
LEFT JOIN $countries c ON c.code = m.i94res
LEFT JOIN counts p
    ON p.i94res IS NOT DISTINCT FROM m.i94res AND p.year = m.year - 1 AND p.month = m.month
