SELECT i94res AS country_of_origin,
    CASE WHEN i94bir BETWEEN 0 AND 120 THEN floor(i94bir)::INT // 10 * 10 END AS age_band,
    count(*) FILTER (upper(trim(gender, ' ')) = 'F') AS female,
    count(*) FILTER (upper(trim(gender, ' ')) = 'M') AS male,
    count(*) - female - male AS other_or_unknown,
    count(*) / sum(count(*)) OVER (PARTITION BY i94res) AS country_share
FROM arrivals GROUP BY i94res, age_band
