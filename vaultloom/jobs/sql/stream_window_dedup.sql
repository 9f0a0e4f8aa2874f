SELECT make_timestamp(floor(epoch_us(delivered_at) / 15000000)::BIGINT * 15000000) AS window_start,
       hk_employer, first(row_id ORDER BY delivered_at, firm NULLS FIRST, row_id) AS row_id
FROM review_rows
WHERE has_employer
GROUP BY window_start, hk_employer
