WITH records AS (
    SELECT file_id, object_name, modified_at, line_no, dense_rank() OVER (
        ORDER BY cicid, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa,
            gender, biryear, visatype) AS record
    FROM $read_arrival_files JOIN input_files USING (file_id)
),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY record ORDER BY modified_at, file_id, line_no) AS overall,
        row_number() OVER (PARTITION BY record, file_id ORDER BY line_no) AS in_file
    FROM records
)
SELECT file_id, object_name, count(*) AS records, count(*) FILTER (overall = 1) AS "new",
    count(*) FILTER (overall > 1 AND in_file = 1) AS resent,
    count(*) FILTER (in_file > 1) AS repeated
FROM placed GROUP BY ALL
