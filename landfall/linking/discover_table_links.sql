WITH cells AS (
    SELECT 'arrivals' AS tab, * FROM (SELECT COLUMNS(['cicid', 'i94res', 'i94port', 'i94addr',
        'gender', 'visatype', 'admnum', 'occup'])::VARCHAR FROM arrivals) UNPIVOT (value FOR col
        IN (COLUMNS(*)))
    UNION ALL
    SELECT 'country_codes' AS tab, * FROM (SELECT COLUMNS(['code', 'i94ctry'])::VARCHAR FROM
        country_codes) UNPIVOT (value FOR col IN (COLUMNS(*)))
    UNION ALL
    SELECT 'port_codes' AS tab, * FROM (SELECT COLUMNS(['id', 'port'])::VARCHAR FROM port_codes)
        UNPIVOT (value FOR col IN (COLUMNS(*)))
    UNION ALL
    SELECT 'state_codes' AS tab, * FROM (SELECT COLUMNS(['code', 'state'])::VARCHAR FROM
        state_codes) UNPIVOT (value FOR col IN (COLUMNS(*)))
    UNION ALL
    SELECT 'city_temperatures' AS tab, * FROM (SELECT COLUMNS(['dt', 'city', 'country',
        'latitude', 'longitude'])::VARCHAR FROM city_temperatures) UNPIVOT (value FOR col IN
        (COLUMNS(*)))
    UNION ALL
    SELECT 'city_demographics' AS tab, * FROM (SELECT COLUMNS(['city', 'state',
        'male_population', 'female_population', 'total_population', 'number_of_veterans',
        'foreign_born', 'state_code', 'race', 'race_count'])::VARCHAR FROM city_demographics)
        UNPIVOT (value FOR col IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airport_codes' AS tab, * FROM (SELECT COLUMNS(['ident', 'airport_type',
        'airport_name', 'elevation_ft', 'continent', 'country', 'state_code', 'municipality',
        'port_code', 'local_code'])::VARCHAR FROM airport_codes) UNPIVOT (value FOR col IN
        (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS tab, * FROM (SELECT COLUMNS(['o_orderkey', 'o_custkey', 'o_orderstatus',
        'o_orderpriority'])::VARCHAR FROM orders) UNPIVOT (value FOR col IN (COLUMNS(*)))
), counts AS (
    SELECT tab, col, value, count(*) AS n, count(*) OVER own AS n_values,
        sum(count(*)) OVER own AS n_rows
    FROM cells WHERE value <> '' GROUP BY tab, col, value WINDOW own AS (PARTITION BY tab, col)
)
SELECT a.tab AS from_table, a.col AS from_column, b.tab AS to_table, b.col AS to_column,
    a.n_values AS from_values, b.n_values AS to_values, count(*) AS shared_values,
    sum(a.n) / max(a.n_rows) AS row_share, sum(a.n * b.n)::BIGINT AS joined_rows
FROM counts a JOIN counts b ON a.value = b.value AND a.tab <> b.tab
GROUP BY ALL HAVING row_share >= 0.5
