SELECT *, count(*) OVER (PARTITION BY cicid) AS filings
FROM arrivals
WHERE cicid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cicid
    ORDER BY dtadfile DESC, i94res DESC, i94port DESC, arrdate DESC, i94mode DESC, i94addr DESC,
        depdate DESC, i94bir DESC, i94visa DESC, gender DESC, biryear DESC, visatype DESC,
        admnum DESC, occup DESC)
