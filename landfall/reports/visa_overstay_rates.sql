WITH classes AS (
    SELECT visatype, min(purpose) AS purpose,
        max(permitted_days) FILTER (permitted_days >= 0) AS permitted_days
    FROM visa_classes GROUP BY ALL
), visits AS (
    SELECT *, DATE '2017-12-31' - arrival_date > permitted_days AS is_due,
        coalesce(departure_date <= DATE '2017-12-31', false) AS has_left
    FROM $trips LEFT JOIN classes USING (visatype)
    WHERE arrival_date <= DATE '2017-12-31' AND coalesce(departure_date >= arrival_date, true)
)
SELECT i94res AS country_of_origin, visatype AS visa_type, purpose, permitted_days,
    count(*) AS visits, count(*) FILTER (is_due) AS due,
    count(*) FILTER (is_due AND has_left AND stay_days > permitted_days) AS left_late,
    count(*) FILTER (is_due AND NOT has_left) AS no_departure,
    left_late / nullif(due, 0) AS overstay_rate,
    (left_late + no_departure) / nullif(due, 0) AS possible_rate
FROM visits GROUP BY 1, 2, 3, 4
