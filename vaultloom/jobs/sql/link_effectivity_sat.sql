SELECT lk_movie_cert, hk_movie, hk_cert, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY hk_movie ORDER BY delivered_at) AS valid_to
FROM (
    SELECT * FROM movie_records
    QUALIFY certificate IS DISTINCT FROM lag(certificate) OVER (PARTITION BY hk_movie ORDER BY delivered_at)
)
QUALIFY has_cert
