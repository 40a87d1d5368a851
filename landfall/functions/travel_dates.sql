SELECT cicid, arrival_date, departure_date FROM $trips
