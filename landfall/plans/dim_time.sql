SELECT date, $calendar_columns
FROM (SELECT DISTINCT arrival_date AS date FROM $trips)
ORDER BY date NULLS FIRST
