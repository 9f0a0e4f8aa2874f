SELECT table_name, row_id FROM review_targets WHERE NOT from_csv
