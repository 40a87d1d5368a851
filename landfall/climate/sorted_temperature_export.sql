SELECT row_number() OVER (
        ORDER BY year NULLS FIRST, city NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST,
            longitude NULLS FIRST) AS position,
    *
FROM $yearly_means
