SELECT hk_employer, firm, delivered_at AS ldts
FROM review_rows
WHERE has_employer
QUALIFY row_number() OVER (PARTITION BY hk_employer ORDER BY delivered_at, row_id) = 1
    AND delivered_at >= TIMESTAMP '2024-01-16'
