SELECT * RENAME (
    i94res AS country_of_origin, i94port AS port_id, i94mode AS arrival_mode,
    i94addr AS destination_state, i94bir AS age, i94visa AS visa_category)
FROM arrivals
