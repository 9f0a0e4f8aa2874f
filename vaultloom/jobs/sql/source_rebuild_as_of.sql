WITH known AS (
    SELECT * FROM vault_rows WHERE ldts <= TIMESTAMP '2023-12-25'
),
named AS (
    SELECT table_name, hash_key, min(detail) AS name FROM known WHERE table_name LIKE '%hub' GROUP BY ALL
),
related AS (
    SELECT hk_movie, other_hub, name
    FROM (
        SELECT hk_movie, other_hub, last(other_key ORDER BY ldts, other_key) AS other_key
        FROM known WHERE table_name LIKE '%link' GROUP BY hk_movie, other_hub
    )
    JOIN named ON table_name = other_hub AND hash_key = other_key
)
SELECT v.hk_movie, named.name AS movie_name, genres.name AS genre, certificates.name AS certificate,
       payload.*, ldts
FROM (
    SELECT * FROM satellite_versions
    WHERE ldts <= TIMESTAMP '2023-12-25'
    QUALIFY ldts = max(ldts) OVER (PARTITION BY hk_movie)
) v
LEFT JOIN named ON table_name = 'movie_hub' AND hash_key = v.hk_movie
LEFT JOIN related genres ON genres.other_hub = 'genre_hub' AND genres.hk_movie = v.hk_movie
LEFT JOIN related certificates ON certificates.other_hub = 'cert_hub' AND certificates.hk_movie = v.hk_movie
WHERE NOT meta_is_deleted
