-- DuckDB's levenshtein counts bytes, so each pair's letters are first mapped to one byte each.
WITH pairs AS (
    SELECT port_id, city, port_city AS a, upper(trim(city, ' ')) AS b,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM $port_places JOIN $cities ON upper(trim(state_code, ' ')) = port_state
),
closest AS (
    SELECT port_id, city AS matched_city,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY port_id ORDER BY distance, city) = 1
)
SELECT * FROM $port_places LEFT JOIN closest USING (port_id)
