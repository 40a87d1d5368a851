WITH RECURSIVE filings AS (SELECT DISTINCT cicid, admnum FROM arrivals WHERE admnum <> 0),
spokes AS (
    SELECT admnum AS a, min(admnum) OVER (PARTITION BY cicid) AS b
    FROM filings WHERE cicid IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
least_linked (admnum, traveller_id) USING KEY (admnum) AS (
    SELECT DISTINCT admnum, admnum FROM filings
    UNION ALL
    SELECT b, min(changed.traveller_id)
    FROM least_linked changed
    JOIN links ON a = changed.admnum
    JOIN recurring.least_linked known ON known.admnum = b
    WHERE changed.traveller_id < known.traveller_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY traveller_id) AS group_size FROM least_linked
