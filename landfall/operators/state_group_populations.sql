SELECT state_code, COLUMNS('_population')::BIGINT
FROM (
    PIVOT $population_groups
    ON population_group IN (
        white_population, black_population, asian_population, latino_population, native_population)
    USING sum(race_count) GROUP BY state_code
)
