WITH mixes AS (
    SELECT i94port, i94res, count(*) AS n,
        sqrt(sum(count(*) ** 2) OVER (PARTITION BY i94port)) AS norm
    FROM arrivals
    WHERE i94res IS NOT NULL AND i94port IN (SELECT id FROM port_codes)
    GROUP BY i94port, i94res
)
SELECT a.i94port AS port_a, b.i94port AS port_b, count(*) AS shared_countries,
    least(sum(a.n * b.n) / max(a.norm * b.norm), 1) AS similarity
FROM mixes a JOIN mixes b ON a.i94res = b.i94res AND a.i94port < b.i94port
GROUP BY ALL
