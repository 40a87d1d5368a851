WITH named AS (
    SELECT dimension, code, min(name) AS name FROM $listed_codes WHERE code IS NOT NULL GROUP BY ALL
), members AS (
    SELECT *, false AS is_inferred FROM named
    UNION ALL
    SELECT o.dimension, o.code, n.name, true
    FROM $fact_orphan_keys o
    LEFT JOIN named n ON n.dimension = o.dimension AND n.code = o.suggested_code
    WHERE o.code IS NOT NULL
    UNION ALL
    SELECT unnest(['d_country', 'd_port', 'd_state']), NULL, 'Unknown', true
)
SELECT *, dimension || coalesce(':' || code, '') AS code_key FROM members
