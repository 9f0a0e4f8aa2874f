-- The five review tables after the whole feed was loaded from CSV, as of its arrival times.
SELECT table_name, hash_key, ldts, detail
FROM review_targets
WHERE from_csv AND table_name <> 'review_sat'
QUALIFY row_number() OVER (PARTITION BY table_name, hash_key ORDER BY ldts, row_id) = 1
UNION ALL
SELECT * FROM (
    SELECT table_name, hash_key, ldts, arg_max(detail, row_id) AS detail
    FROM review_targets
    WHERE from_csv AND table_name = 'review_sat'
    GROUP BY ALL
)
QUALIFY detail IS DISTINCT FROM lag(detail) OVER (PARTITION BY hash_key ORDER BY ldts)
