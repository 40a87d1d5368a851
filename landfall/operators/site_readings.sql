SELECT city, country, latitude, longitude, dt, averagetemperature FROM city_temperatures
