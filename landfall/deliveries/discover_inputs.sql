SELECT *, count(*) OVER (PARTITION BY table_name) > 1 AS collides
FROM (
    SELECT object_name, size_bytes, object_name[7:-5] AS stem,
        lower(replace(stem, '-', '_')) AS table_name
    FROM input_files
    WHERE object_name LIKE 'input/%.csv' AND size_bytes <> 0
        AND NOT regexp_matches(object_name, '/[_.][^/]*\z')
)
