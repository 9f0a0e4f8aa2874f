SELECT table_name, hash_key, ldts, CASE WHEN table_name = 'review_sat' THEN detail END AS hdiff
FROM review_vault
