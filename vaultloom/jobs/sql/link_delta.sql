SELECT lk_job_review, hk_employer, hk_job, delivered_at AS ldts
FROM review_rows
WHERE has_employer AND has_job
QUALIFY row_number() OVER (PARTITION BY lk_job_review ORDER BY delivered_at, row_id) = 1
    AND delivered_at >= TIMESTAMP '2024-01-16'
