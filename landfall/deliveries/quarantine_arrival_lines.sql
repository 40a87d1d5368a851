WITH lines AS (SELECT * FROM $arrival_lines),
records AS (
    SELECT l.*, h.line_text AS header, list_transform(h.fields, lambda name: lower(name)) AS names
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND h.well_quoted AND h.line_text <> ''
),
picked AS (
    SELECT *, list_transform(
        ['arrdate', 'depdate', 'cicid', 'i94res', 'i94mode', 'i94bir', 'i94visa', 'biryear'],
        lambda name: nullif(fields[list_position(names, name)], '')) AS numbers
    FROM records
)
SELECT file_id, line_no, line_text,
    CASE
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = header THEN 'header'
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN list_bool_or([NOT regexp_full_match(v, $number_pattern) FOR v IN numbers])
            THEN 'number'
        WHEN list_bool_or([round(v::DOUBLE) NOT BETWEEN -715509 AND 2936549 FOR v IN numbers[:2]])
            THEN 'date'
        ELSE 'ok'
    END AS status
FROM picked
