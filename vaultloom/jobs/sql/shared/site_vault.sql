-- The review vault with the site link, and for each row its stored parent keys and its employer.
WITH reviews AS (SELECT *, delivered_at AS ldts FROM review_variants WHERE from_csv AND has_employer AND has_job),
links AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY lk_job_review ORDER BY ldts, row_id) = 1),
sites AS (
    SELECT md5(link_text || '|' || job_location) AS hash_key, ldts, lk_job_review, hk_location
    FROM reviews WHERE has_location
    QUALIFY row_number() OVER (PARTITION BY hash_key ORDER BY ldts, row_id) = 1)
SELECT table_name, hash_key, ldts, IF(table_name = 'employer_hub', hash_key, NULL) AS hk_employer
FROM review_vault WHERE table_name LIKE '%hub'
UNION ALL BY NAME
SELECT table_name, hash_key, review_vault.ldts, hk_employer, hk_job
FROM review_vault JOIN links ON hash_key = lk_job_review WHERE table_name NOT LIKE '%hub'
UNION ALL BY NAME
SELECT 'job_site_link' AS table_name, hash_key, sites.ldts, hk_employer, sites.hk_location
FROM sites JOIN links USING (lk_job_review)
