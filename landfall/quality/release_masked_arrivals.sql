WITH level_start AS (
    SELECT i94port AS port_id, date_trunc('month', arrival_date)::DATE AS arrival_month,
        CASE WHEN i94bir BETWEEN 0 AND 120 THEN (floor(i94bir / 10) * 10)::INT END AS age_band,
        gender, i94res AS country_of_origin, NULL::INT AS mask_level, visatype AS visa_type,
        stay_days, nullif(admnum, 0) AS person
    FROM $trips
), level_0 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER (PARTITION BY port_id, arrival_month, age_band, gender, country_of_origin) >= 5
        THEN 0 END) AS mask_level) FROM level_start
), level_1 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER (PARTITION BY arrival_month, age_band, gender, country_of_origin) >= 5
        THEN 1 END) AS mask_level) FROM level_0
), level_2 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER (PARTITION BY age_band, gender, country_of_origin) >= 5
        THEN 2 END) AS mask_level) FROM level_1
), level_3 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER (PARTITION BY gender, country_of_origin) >= 5
        THEN 3 END) AS mask_level) FROM level_2
), level_4 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER (PARTITION BY country_of_origin) >= 5
        THEN 4 END) AS mask_level) FROM level_3
), level_5 AS (
    SELECT * REPLACE (coalesce(mask_level, CASE WHEN count(DISTINCT person) FILTER (mask_level IS NULL)
        OVER () >= 5
        THEN 5 END) AS mask_level) FROM level_4
)
SELECT
    CASE WHEN mask_level <= 0 THEN port_id END AS port_id,
    CASE WHEN mask_level <= 1 THEN arrival_month END AS arrival_month,
    CASE WHEN mask_level <= 2 THEN age_band END AS age_band,
    CASE WHEN mask_level <= 3 THEN gender END AS gender,
    CASE WHEN mask_level <= 4 THEN country_of_origin END AS country_of_origin,
    mask_level, visa_type, stay_days
FROM level_5 WHERE mask_level IS NOT NULL
