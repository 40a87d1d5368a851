WITH marked AS (
    SELECT arrival_date, 'filed' AS side,
        coalesce(dtadfile <= last_day(arrival_date) + 7, false) AS in_time,
        coalesce(cicid IN (SELECT cicid FROM arrival_updates), false) AS corrected
    FROM $trips
    UNION ALL
    SELECT arrival_date, 'now', false, coalesce(cicid IN (SELECT cicid FROM arrival_updates), false)
    FROM $updated_fact
)
SELECT date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) FILTER (in_time) AS published,
    count(*) FILTER (side = 'filed' AND NOT in_time) AS filed_late,
    count(*) FILTER (side = 'filed' AND corrected) AS removed,
    count(*) FILTER (side = 'now' AND corrected) AS added,
    count(*) FILTER (side = 'now') AS restated
FROM marked GROUP BY ALL
