SELECT row_id, test_field, firm, hk_employer FROM review_rows
