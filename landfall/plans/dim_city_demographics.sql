SELECT city AS city_name, state AS state_name, state_code AS state_id, median_age,
    male_population::DECIMAL(38, 9) AS male_population,
    female_population::DECIMAL(38, 9) AS female_population,
    foreign_born::DECIMAL(38, 9) AS foreign_born,
    sum(race_count) FILTER (race = 'White')::BIGINT AS white_population,
    sum(race_count) FILTER (race = 'Black or African-American')::BIGINT AS black_population,
    sum(race_count) FILTER (race = 'Asian')::BIGINT AS asian_population,
    sum(race_count) FILTER (race = 'Hispanic or Latino')::BIGINT AS latino_population,
    sum(race_count) FILTER (race = 'American Indian and Alaska Native')::BIGINT AS native_population
FROM city_demographics
GROUP BY ALL
ORDER BY state_name NULLS FIRST, city_name NULLS FIRST
