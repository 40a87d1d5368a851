SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month)) + 1] AS level,
    year, quarter, month, count(*) AS arrivals, count(DISTINCT cicid) AS records,
    count(DISTINCT nullif(admnum, 0)) AS admissions, count(DISTINCT i94port) AS ports
FROM (SELECT *, $calendar_columns FROM (SELECT *, arrival_date AS date FROM $trips))
WHERE date IS NOT NULL
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
