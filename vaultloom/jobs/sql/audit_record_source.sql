SELECT row_id, rsrc FROM review_feed JOIN run_values ON rsrc = 'reviews'
