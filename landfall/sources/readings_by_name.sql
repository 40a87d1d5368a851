SELECT * FROM city_temperatures
