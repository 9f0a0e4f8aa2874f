SELECT row_id, hk_employer, hk_job, hk_location, lk_job_review, lk_job_review AS hk_review
FROM review_rows
