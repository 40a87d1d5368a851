SELECT i94res AS country_of_origin, i94port AS port_id, i94addr AS destination_state,
    count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM arrivals
WHERE i94res IS NOT NULL AND i94port IS NOT NULL AND i94addr IS NOT NULL
GROUP BY i94res, i94port, i94addr
QUALIFY estimated_rows * 1000 >= total_rows
