SELECT delivered_at::DATE AS load_date, count(*) AS row_count,
       count(DISTINCT lk_job_review) AS distinct_keys,
       min(delivered_at) AS first_ldts, max(delivered_at) AS last_ldts
FROM review_rows
GROUP BY load_date
