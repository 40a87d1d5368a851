WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM arrival_updates)
    WINDOW w AS (PARTITION BY cicid ORDER BY reported_at, update_id)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER w
        OR i94addr IS DISTINCT FROM lag(i94addr) OVER w
        OR depdate IS DISTINCT FROM lag(depdate) OVER w
        OR visatype IS DISTINCT FROM lag(visatype) OVER w
)
SELECT cicid, (row_number() OVER w)::INT AS version, update_id, withdrawn, i94addr, depdate,
    visatype, reported_at AS valid_from, lead(reported_at) OVER w AS valid_to,
    lead(update_id) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY cicid ORDER BY reported_at, update_id)
