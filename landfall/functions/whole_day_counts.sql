SELECT cicid, TRY_CAST(round(arrdate) AS INT) AS arrdate, TRY_CAST(round(depdate) AS INT) AS depdate
FROM arrivals
