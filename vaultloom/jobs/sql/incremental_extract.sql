SELECT row_id, delivered_at, firm, job_title, date_review,
       max(date_review) FILTER (delivered_at < TIMESTAMP '2024-01-16') OVER () AS previous_mark
FROM review_rows
QUALIFY previous_mark IS NULL OR date_review > previous_mark
