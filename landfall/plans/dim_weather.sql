SELECT * FROM $yearly_means
WHERE country = 'United States'
ORDER BY year NULLS FIRST, city NULLS FIRST
