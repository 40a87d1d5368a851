SELECT s.code AS state_id, s.name AS state_name, coalesce(cities, 0) AS cities, residents,
    foreign_born, coalesce(n, 0) AS arrivals,
    CASE WHEN residents > 0 THEN 1000 * coalesce(n, 0) / residents END AS arrivals_per_1000
FROM $states s
LEFT JOIN (
    SELECT state_code, count(*) AS cities, sum(residents)::BIGINT AS residents,
        sum(foreign_born)::BIGINT AS foreign_born
    FROM $cities GROUP BY state_code
) ON state_code = s.code
LEFT JOIN (SELECT i94addr, count(*) AS n FROM arrivals GROUP BY i94addr) ON i94addr = s.code
WHERE s.code IS NOT NULL
