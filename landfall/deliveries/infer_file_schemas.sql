WITH lines AS (SELECT * FROM $csv_lines WHERE well_quoted AND line_text <> ''),
header_columns AS (
    SELECT file_id, line_text AS header, generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT h.file_id, position, column_name, nullif(l.fields[position], '') AS v,
        regexp_full_match(v, '[+-]?\d+') AS is_integer,
        v >= '0001' AND TRY_CAST(v[:10] AS DATE) IS NOT NULL AS has_real_date
    FROM header_columns h LEFT JOIN lines l ON l.file_id = h.file_id AND l.line_text <> h.header
)
SELECT file_id, position, column_name, count(v) AS value_count,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(v AS INT)) FILTER (is_integer) THEN 'int'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (is_integer) THEN 'bigint'
        WHEN count_if(regexp_full_match(v, $number_pattern)) THEN 'double'
        WHEN count_if(has_real_date AND regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN count_if(has_real_date AND regexp_full_match(
            v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')) THEN 'timestamp'
        WHEN count_if(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS data_type
FROM cells GROUP BY file_id, position, column_name
