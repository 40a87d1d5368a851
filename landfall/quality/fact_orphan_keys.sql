WITH listed AS (SELECT * FROM $listed_codes)
SELECT *, fact_rows / (SELECT count(*) FROM arrivals) AS share,
    (SELECT min(l.code) FROM listed l
        WHERE l.dimension = u.dimension AND upper(trim(l.code, ' ')) = upper(trim(u.code, ' ')))
        AS suggested_code
FROM $used_codes u
WHERE NOT EXISTS (FROM listed l WHERE l.dimension = u.dimension AND l.code = u.code)
