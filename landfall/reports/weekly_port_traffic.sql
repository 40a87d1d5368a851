SELECT i94port AS port_id, year(arrival_date) AS year,
    strftime(arrival_date, '%U')::BIGINT AS weekofyear,
    count(*) FILTER (dayname(arrival_date) = 'Sunday') AS sunday,
    count(*) FILTER (dayname(arrival_date) = 'Monday') AS monday,
    count(*) FILTER (dayname(arrival_date) = 'Tuesday') AS tuesday,
    count(*) FILTER (dayname(arrival_date) = 'Wednesday') AS wednesday,
    count(*) FILTER (dayname(arrival_date) = 'Thursday') AS thursday,
    count(*) FILTER (dayname(arrival_date) = 'Friday') AS friday,
    count(*) FILTER (dayname(arrival_date) = 'Saturday') AS saturday,
    count(*) AS arrivals
FROM $trips WHERE arrival_date IS NOT NULL GROUP BY ALL
