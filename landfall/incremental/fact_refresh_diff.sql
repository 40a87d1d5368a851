SELECT * EXCLUDE (side),
    count(*) FILTER (side = 'old') AS old_copies, count(*) FILTER (side = 'new') AS new_copies
FROM (SELECT *, 'old' AS side FROM $fact UNION ALL SELECT *, 'new' FROM $updated_fact)
GROUP BY ALL
HAVING old_copies <> new_copies
