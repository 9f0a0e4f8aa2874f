SELECT make_timestamp(floor(epoch_us(delivered_at) / 15000000)::BIGINT * 15000000) AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end,
       count(*) AS row_count, min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM review_rows
GROUP BY window_start
