WITH matched AS (
    SELECT *,
        CASE WHEN NOT EXISTS (FROM port_codes WHERE id = a.i94port) THEN (
            SELECT min(id) FROM port_codes
            WHERE upper(trim(id, ' ')) = upper(trim(a.i94port, ' '))) END AS new_port,
        CASE WHEN NOT EXISTS (FROM state_codes WHERE code = a.i94addr) THEN (
            SELECT min(code) FROM state_codes
            WHERE upper(trim(code, ' ')) = upper(trim(a.i94addr, ' '))) END AS new_state
    FROM arrivals a
)
SELECT * EXCLUDE (new_port, new_state)
        REPLACE (coalesce(new_port, i94port) AS i94port, coalesce(new_state, i94addr) AS i94addr),
    concat_ws(',', CASE WHEN new_port IS NOT NULL THEN 'i94port' END,
        CASE WHEN new_state IS NOT NULL THEN 'i94addr' END) AS repaired
FROM matched
