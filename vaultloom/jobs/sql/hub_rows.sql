SELECT hk_employer, firm, run.* FROM review_rows JOIN run_values run ON rsrc = 'reviews'
