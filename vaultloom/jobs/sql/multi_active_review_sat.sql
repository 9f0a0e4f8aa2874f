SELECT lk_job_review, load_date, generate_subscripts(members, 1) AS member_no,
       unnest(members) AS hdiff, len(members) AS set_size
FROM (
    SELECT lk_job_review, delivered_at::DATE AS load_date, list_sort(list(DISTINCT hdiff)) AS members
    FROM review_rows
    WHERE has_employer AND has_job
    GROUP BY lk_job_review, load_date
    QUALIFY members IS DISTINCT FROM lag(members) OVER (PARTITION BY lk_job_review ORDER BY load_date)
)
