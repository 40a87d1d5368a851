WITH durations AS (
    SELECT visatype AS visa_type,
        (least(departure_date, DATE '2017-12-31') - arrival_date)::INT AS days,
        count(*) AS n, count(*) FILTER (departure_date <= DATE '2017-12-31') AS departures
    FROM $trips
    WHERE arrival_date <= DATE '2017-12-31' AND coalesce(departure_date, arrival_date) >= arrival_date
    GROUP BY ALL
),
risks AS (
    SELECT visa_type, days AS stay_days,
        (sum(n) OVER (PARTITION BY visa_type ORDER BY days DESC))::BIGINT AS at_risk, departures
    FROM durations
)
SELECT *,
    product(1 - departures / at_risk) OVER (PARTITION BY visa_type ORDER BY stay_days)
        AS still_present
FROM risks WHERE departures > 0
