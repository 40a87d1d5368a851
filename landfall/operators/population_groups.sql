SELECT city, state_code, population_group, race_count
FROM city_demographics LEFT JOIN $races USING (race)
