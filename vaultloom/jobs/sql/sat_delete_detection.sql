SELECT hk_movie, delivered_at AS ldts, row_id IS NULL AS meta_is_deleted
FROM (
    SELECT hk_movie, unnest((SELECT list(DISTINCT delivered_at) FROM movie_rows)) AS delivered_at
    FROM (SELECT DISTINCT hk_movie FROM movie_records)
)
LEFT JOIN movie_records USING (hk_movie, delivered_at)
QUALIFY meta_is_deleted <> lag(row_id IS NULL, 1, true) OVER (PARTITION BY hk_movie ORDER BY delivered_at)
