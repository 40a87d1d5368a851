SELECT dimension, code, count(*) AS lookup_rows, count(DISTINCT name) AS distinct_names,
    coalesce(max(fact_rows), 0) AS fact_rows
FROM $listed_codes LEFT JOIN $used_codes USING (dimension, code)
GROUP BY dimension, code
HAVING code IS NULL OR count(*) > 1 OR count(name) = 0
