WITH stored_rows (table_name, is_null) AS (
    SELECT 'f_immigration_data', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $fact_immigration)
    UNION ALL
    SELECT 'd_country', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_country)
    UNION ALL
    SELECT 'd_port', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_port)
    UNION ALL
    SELECT 'd_state', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_state)
    UNION ALL
    SELECT 'd_time', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_time)
    UNION ALL
    SELECT 'd_weather', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_weather)
    UNION ALL
    SELECT 'd_city_demo', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM $dim_city_demographics)
)
SELECT table_name, description, column_count, count(is_null) AS row_count,
    coalesce(sum(list_sum(is_null::INT[])), 0)::BIGINT AS null_cells
FROM (VALUES
    ('f_immigration_data', 'Fact table IMMIGRATION_DATA', 12),
    ('d_country', 'Dimension table COUNTRY', 2),
    ('d_port', 'Dimension table PORT', 2),
    ('d_state', 'Dimension table STATE', 2),
    ('d_time', 'Dimension table TIME', 7),
    ('d_weather', 'Dimension table WEATHER', 6),
    ('d_city_demo', 'Dimension table CITY_DEMO', 12)
) described (table_name, description, column_count)
LEFT JOIN stored_rows USING (table_name)
GROUP BY ALL
