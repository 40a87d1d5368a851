SELECT * FROM city_demographics ORDER BY state NULLS FIRST, city NULLS FIRST
