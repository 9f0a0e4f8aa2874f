SELECT coalesce(employer, 'all') AS hk_employer, coalesce(job, 'all') AS hk_job, count(*) AS reviews,
       sum(overall_rating)::DOUBLE / count(overall_rating) AS avg_rating,
       avg((recommend = 'yes')::INT) FILTER (recommend IN ('yes', 'no')) AS recommend_share
FROM (
    SELECT DISTINCT * EXCLUDE (row_id, delivered_at, job_location, hk_location, has_location, cells_to_type)
                      RENAME (hk_employer AS employer, hk_job AS job)
    FROM review_rows
    WHERE has_employer AND has_job
)
GROUP BY ROLLUP (employer, job)
HAVING count(*) > 0
