WITH cleaned AS (
    SELECT *, delivered_at AS ldts,
           coalesce(upper(replace(trim(COLUMNS('^(test_field|firm|job_title|job_location)$'), ' '), 'ß', 'ss')), 'None') AS 'new_\1'
    FROM review_variants WHERE from_csv),
employers AS (
    SELECT hk_employer, min(ldts) AS ldts, first(new_test_field || '|' || new_firm ORDER BY ldts, row_id) AS text
    FROM cleaned WHERE has_employer GROUP BY ALL),
jobs AS (SELECT hk_job, min(ldts) AS ldts, new_job_title AS text FROM cleaned WHERE has_job GROUP BY ALL),
links AS (
    SELECT lk_job_review, stored.ldts, employers.text || '|' || jobs.text AS text
    FROM (
        SELECT * FROM cleaned WHERE has_employer AND has_job
        QUALIFY row_number() OVER (PARTITION BY lk_job_review ORDER BY ldts, row_id) = 1
    ) stored JOIN employers USING (hk_employer) JOIN jobs USING (hk_job))
SELECT table_name, md5(text) AS hash_key, min(ldts) AS ldts, NULL::VARCHAR AS hdiff
FROM (
    SELECT 'employer_hub' AS table_name, text, ldts FROM employers
    UNION ALL SELECT 'job_hub', text, ldts FROM jobs
    UNION ALL SELECT 'location_hub', new_job_location, ldts FROM cleaned WHERE has_location
    UNION ALL SELECT 'job_review_lnk', text, ldts FROM links)
GROUP BY table_name, text
UNION ALL
SELECT * FROM (
    SELECT table_name, md5(text) AS new_key, review_vault.ldts, max(detail) AS hdiff
    FROM review_vault JOIN links ON hash_key = lk_job_review
    WHERE table_name = 'review_sat' GROUP BY ALL)
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY new_key ORDER BY ldts)
