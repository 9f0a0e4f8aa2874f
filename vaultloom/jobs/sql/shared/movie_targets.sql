-- Every valid row that the movie feed holds for each of its six tables.
SELECT 'movie_hub' AS table_name, hk_movie AS hash_key, delivered_at AS ldts, movie_name AS detail, row_id
FROM movie_rows WHERE has_name
UNION ALL
SELECT 'genre_hub', hk_genre, delivered_at, genre, row_id FROM movie_rows WHERE has_genre
UNION ALL
SELECT 'cert_hub', hk_cert, delivered_at, certificate, row_id FROM movie_rows WHERE has_cert
UNION ALL
SELECT 'movie_genre_link', lk_movie_genre, delivered_at, hk_movie || '|' || hk_genre, row_id
FROM movie_rows WHERE has_name AND has_genre
UNION ALL
SELECT 'movie_cert_link', lk_movie_cert, delivered_at, hk_movie || '|' || hk_cert, row_id
FROM movie_rows WHERE has_name AND has_cert
UNION ALL
SELECT 'movie_sat', hk_movie, delivered_at, hdiff, row_id FROM movie_rows WHERE has_name
