SELECT s.code AS state_id,
    (row_number() OVER (PARTITION BY s.code ORDER BY n DESC, i94res))::INT AS place,
    s.name AS state_name, i94res AS country_of_origin, c.name AS country_name, n AS arrivals,
    n / sum(n) OVER (PARTITION BY s.code) AS state_share
FROM (SELECT i94addr, i94res, count(*) AS n FROM arrivals WHERE i94res IS NOT NULL GROUP BY ALL)
JOIN $states s ON s.code = i94addr
LEFT JOIN $countries c ON c.code = i94res
QUALIFY place <= 5
