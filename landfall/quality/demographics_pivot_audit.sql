SELECT city, state, state_code,
    count(DISTINCT (median_age, male_population, female_population, foreign_born))
        AS dimension_rows,
    count(DISTINCT population_group) FILTER (race_rows > 1) AS repeated_races,
    count(*) FILTER (population_group IS NULL) AS unlisted_rows,
    coalesce(sum(race_count) FILTER (population_group IS NULL), 0)::BIGINT AS dropped_people
FROM (
    SELECT *, count(*) OVER (PARTITION BY city, state, state_code, race) AS race_rows
    FROM city_demographics LEFT JOIN $races USING (race)
)
GROUP BY city, state, state_code
HAVING dimension_rows > 1 OR repeated_races > 0 OR unlisted_rows > 0
