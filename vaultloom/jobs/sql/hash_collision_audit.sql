SELECT table_name, hash_key, count(DISTINCT parts) AS business_keys, count(*) AS source_rows
FROM (
    SELECT 'employer_hub' AS table_name, hk_employer AS hash_key, [test_field, firm] AS parts
    FROM review_rows
    UNION ALL
    SELECT 'job_review_lnk', lk_job_review, [test_field, firm, job_title] FROM review_rows
)
GROUP BY table_name, hash_key
HAVING business_keys > 1
