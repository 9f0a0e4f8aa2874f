-- The typed and hashed review feed.
SELECT * FROM review_variants WHERE NOT from_csv
