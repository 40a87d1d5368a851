WITH visits AS (
    SELECT * FROM $trips WHERE coalesce(departure_date, arrival_date) >= arrival_date
),
moves AS (
    SELECT i94addr, arrival_date AS date, 1 AS change FROM visits
    UNION ALL SELECT i94addr, departure_date, -1 FROM visits WHERE departure_date IS NOT NULL
)
SELECT i94addr AS destination_state, date,
    count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS departed,
    (sum(sum(change)) OVER (PARTITION BY i94addr ORDER BY date))::BIGINT AS present
FROM moves GROUP BY i94addr, date
