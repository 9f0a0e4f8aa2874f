SELECT row_id, delivered_at, ldts FROM review_rows JOIN run_values ON rsrc = 'reviews'
