WITH totals (table_name, measure, staged, kept) AS (
    SELECT 'f_immigration_data', 'rows', count(*), count(*) FROM arrivals
    UNION ALL SELECT 'f_immigration_data', 'arrival_dates', count(arrdate), count(arrival_date)
        FROM $trips
    UNION ALL SELECT 'f_immigration_data', 'departure_dates', count(depdate), count(departure_date)
        FROM $trips
    UNION ALL SELECT 'f_immigration_data', 'ages', (SELECT count(i94bir) FROM arrivals), count(age)
        FROM $fact
    UNION ALL SELECT 'f_immigration_data', 'birth_years', (SELECT count(biryear) FROM arrivals),
        count(birth_year) FROM $fact
    UNION ALL SELECT 'd_country', 'rows', count(*), count(*) FROM country_codes
    UNION ALL SELECT 'd_port', 'rows', count(*), count(*) FROM port_codes
    UNION ALL SELECT 'd_state', 'rows', count(*), count(*) FROM state_codes
    UNION ALL SELECT 'd_time', unnest(['rows', 'dates']), count(*), count(*)
        FROM (SELECT DISTINCT arrival_date FROM $fact)
    UNION ALL SELECT 'd_time', 'fact_rows', count(*), count(*) FROM arrivals
    UNION ALL SELECT 'd_weather', 'site_years',
        count(*) FILTER (upper(trim(country, ' ')) = 'UNITED STATES'),
        count(*) FILTER (country = 'United States') FROM $yearly_means
    UNION ALL SELECT 'd_city_demo', 'people', coalesce(sum(race_count), 0)::BIGINT,
        coalesce(sum(race_count) FILTER (population_group IS NOT NULL), 0)::BIGINT
        FROM city_demographics LEFT JOIN $races USING (race)
)
SELECT table_name, measure, staged, kept AS "stored", staged - kept AS loss FROM totals
