WITH serving AS (
    SELECT port_code, ident, state_code FROM airport_codes
    WHERE ident IS NOT NULL AND state_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY ident, state_code) = 1
)
SELECT i94port AS port_id, year(arrival_date) AS year, ident AS airport_ident,
    state_code AS airport_state, count(*) AS arrivals,
    avg((i94addr <> state_code)::INT) AS onward_share
FROM $trips LEFT JOIN serving ON port_code = i94port
WHERE i94mode = 1 AND i94port IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY ALL
