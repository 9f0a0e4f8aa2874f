SELECT row_id, meta_is_deleted FROM review_feed JOIN run_values ON rsrc = 'reviews'
