SELECT md5(link_text || '|' || coalesce(job_location, 'None')) AS lk_job_site, lk_job_review,
       hk_location, current_status, run.*
FROM review_rows JOIN run_values run ON rsrc = 'reviews'
