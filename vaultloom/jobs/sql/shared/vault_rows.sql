-- The six stored tables, stacked.
SELECT * REPLACE (make_timestamp(epoch_us(ldts)) AS ldts)
FROM (
    SELECT 'movie_hub' AS table_name, hk_movie AS hash_key, movie_name AS detail, *
    FROM stored_movie_hub
    UNION ALL BY NAME
    SELECT 'genre_hub' AS table_name, hk_genre AS hash_key, genre AS detail, *
    FROM stored_genre_hub
    UNION ALL BY NAME
    SELECT 'cert_hub' AS table_name, hk_cert AS hash_key, certificate AS detail, *
    FROM stored_cert_hub
    UNION ALL BY NAME
    SELECT 'movie_genre_link' AS table_name, lk_movie_genre AS hash_key, 'genre_hub' AS other_hub,
           hk_genre AS other_key, hk_movie || '|' || hk_genre AS detail, *
    FROM stored_movie_genre_link
    UNION ALL BY NAME
    SELECT 'movie_cert_link' AS table_name, lk_movie_cert AS hash_key, 'cert_hub' AS other_hub,
           hk_cert AS other_key, hk_movie || '|' || hk_cert AS detail, *
    FROM stored_movie_cert_link
    UNION ALL BY NAME
    SELECT 'movie_sat' AS table_name, hk_movie AS hash_key, hdiff AS detail, *
    FROM stored_movie_sat
)
