WITH coded AS (
    SELECT date_trunc('month', dtadfile)::DATE AS filing_month,
        unnest(['i94res', 'i94port', 'i94mode', 'i94addr', 'i94visa', 'gender', 'visatype'])
            AS column_name,
        unnest([i94res::VARCHAR, i94port, arrival_mode, i94addr, visa_category, gender, visatype])
            AS code
    FROM $trips WHERE dtadfile IS NOT NULL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY column_name, filing_month) AS share
    FROM (SELECT *, count(*) AS n FROM coded GROUP BY ALL)
), compared AS (
    SELECT s.column_name, s.filing_month, sum(s.n)::BIGINT AS filings,
        1 - sum(least(s.share, coalesce(e.share, 0))) AS shifted,
        coalesce(sum(s.share) FILTER (e.share IS NULL), 0) AS unseen
    FROM shares s LEFT JOIN shares e
        ON e.column_name = s.column_name AND e.code IS NOT DISTINCT FROM s.code
        AND e.filing_month = s.filing_month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT column_name, filing_month, filings,
    CASE WHEN earlier IS NOT NULL THEN shifted END AS shifted_share,
    CASE WHEN earlier IS NOT NULL THEN unseen END AS new_share
FROM compared LEFT JOIN (SELECT DISTINCT filing_month AS earlier FROM shares)
    ON earlier = filing_month - INTERVAL 1 MONTH
