SELECT cicid, age AS i94bir, birth_year AS biryear FROM $fact
