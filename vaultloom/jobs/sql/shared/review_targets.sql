-- Every valid row that the review feed holds for each of its five tables.
SELECT 'employer_hub' AS table_name, hk_employer AS hash_key, firm AS detail,
       delivered_at AS ldts, row_id, from_csv
FROM review_variants WHERE has_employer
UNION ALL
SELECT 'job_hub', hk_job, job_title, delivered_at, row_id, from_csv
FROM review_variants WHERE has_job
UNION ALL
SELECT 'location_hub', hk_location, job_location, delivered_at, row_id, from_csv
FROM review_variants WHERE has_location
UNION ALL
SELECT 'job_review_lnk', lk_job_review, hk_employer || '|' || hk_job, delivered_at, row_id, from_csv
FROM review_variants WHERE has_employer AND has_job
UNION ALL
SELECT 'review_sat', lk_job_review, hdiff, delivered_at, row_id, from_csv
FROM review_variants WHERE has_employer AND has_job
