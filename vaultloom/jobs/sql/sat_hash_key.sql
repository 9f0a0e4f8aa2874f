SELECT row_id, lk_job_review AS hk_review, headline FROM review_rows
