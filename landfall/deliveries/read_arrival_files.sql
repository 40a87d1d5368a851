WITH lines AS (SELECT * FROM $arrival_lines WHERE well_quoted AND line_text <> ''),
records AS (
    SELECT l.file_id, l.line_no,
        list_transform(h.fields, lambda name: lower(name)) AS names,
        list_transform(l.fields, lambda v: nullif(v, '')) AS texts,
        list_transform(l.fields,
            lambda v: CASE WHEN regexp_full_match(v, $number_pattern) THEN v::DOUBLE END) AS numbers
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_text <> h.line_text
)
SELECT file_id, line_no,
    numbers[list_position(names, 'cicid')] AS cicid,
    numbers[list_position(names, 'i94res')] AS i94res,
    texts[list_position(names, 'i94port')] AS i94port,
    numbers[list_position(names, 'arrdate')] AS arrdate,
    numbers[list_position(names, 'i94mode')] AS i94mode,
    texts[list_position(names, 'i94addr')] AS i94addr,
    numbers[list_position(names, 'depdate')] AS depdate,
    numbers[list_position(names, 'i94bir')] AS i94bir,
    numbers[list_position(names, 'i94visa')] AS i94visa,
    texts[list_position(names, 'gender')] AS gender,
    numbers[list_position(names, 'biryear')] AS biryear,
    texts[list_position(names, 'visatype')] AS visatype
FROM records
