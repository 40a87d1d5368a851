SELECT *, (row_number() OVER w)::INT AS visit_no,
    (arrival_date - lag(departure_date) OVER w)::INT AS days_away,
    count(*) OVER (w RANGE INTERVAL 365 DAYS PRECEDING) - 1 AS visits_prior_year
FROM (
    SELECT admnum, arrival_date, max(departure_date) AS departure_date
    FROM $trips WHERE admnum <> 0 AND arrival_date IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY admnum ORDER BY arrival_date)
QUALIFY count(*) OVER (PARTITION BY admnum) > 1
