WITH cells AS (
    SELECT column_name, CASE WHEN column_type = 'DOUBLE' AND v = '-0.0' THEN '0.0' ELSE v END AS v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM arrivals)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE arrivals) USING (column_name)
),
counted AS (
    SELECT *, CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN v::DOUBLE END AS number
    FROM (DESCRIBE arrivals)
    LEFT JOIN (SELECT column_name, v, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
    count(v) AS distinct_count,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    max(length(v)) FILTER (column_type = 'VARCHAR')::INT AS max_length
FROM counted GROUP BY column_name
