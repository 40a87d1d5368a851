SELECT strftime(arrival_date, '%U')::BIGINT AS weekofyear, count(*) AS arrivals
FROM $trips GROUP BY ALL
