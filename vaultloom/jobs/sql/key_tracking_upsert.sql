SELECT hk_employer, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen,
       count(DISTINCT delivered_at::DATE) AS days_seen, count(DISTINCT row_id) AS records
FROM review_rows
WHERE has_employer
GROUP BY hk_employer
