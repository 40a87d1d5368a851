WITH headers AS (
    SELECT f.file_id, object_name, count(*) FILTER (line_no > 1) AS later_lines,
        coalesce(string_split(lower(replace(
            max(line_text) FILTER (line_no = 1 AND line_text <> ''), '"', '')), ','), []) AS names
    FROM input_files f LEFT JOIN input_lines USING (file_id)
    WHERE object_name LIKE 'input/arrivals-%.csv'
    GROUP BY ALL
),
compared AS (
    SELECT *, ['cicid', 'i94res', 'i94port', 'arrdate', 'i94mode', 'i94addr', 'depdate', 'i94bir',
        'i94visa', 'gender', 'biryear', 'visatype'] AS expected
    FROM headers
)
SELECT file_id, object_name,
    coalesce(array_to_string([n FOR n IN expected IF n NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], ','), '') AS extra_columns,
    list_filter(names, lambda n, i: n IN expected AND list_position(names, n) = i)
        <> [n FOR n IN expected IF n IN names] AS reordered,
    later_lines
FROM compared
