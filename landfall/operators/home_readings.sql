SELECT * FROM city_temperatures WHERE country = 'United States'
