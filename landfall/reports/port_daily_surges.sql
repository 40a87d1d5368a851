WITH days AS (
    SELECT i94port AS port_id, arrival_date, count(*) AS arrivals
    FROM $trips WHERE arrival_date IS NOT NULL GROUP BY ALL
),
recent AS (
    SELECT *, (sum(arrivals) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS last_7_days,
        (sum(arrivals) OVER (w RANGE INTERVAL 28 DAYS PRECEDING))::BIGINT - arrivals AS prior_28_days
    FROM days WINDOW w AS (PARTITION BY port_id ORDER BY arrival_date)
)
SELECT *, arrivals >= 10 AND 28 * arrivals > 3 * prior_28_days AS is_surge FROM recent
