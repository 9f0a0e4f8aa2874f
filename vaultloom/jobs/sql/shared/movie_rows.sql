-- The movie feed with typed cells, hash keys and hash difference.
SELECT *,
       md5(coalesce(movie_name, 'None')) AS hk_movie,
       md5(coalesce(genre, 'None')) AS hk_genre,
       md5(coalesce(certificate, 'None')) AS hk_cert,
       md5(coalesce(movie_name, 'None') || '|' || coalesce(genre, 'None')) AS lk_movie_genre,
       md5(coalesce(movie_name, 'None') || '|' || coalesce(certificate, 'None')) AS lk_movie_cert,
       coalesce(trim(movie_name, ' ') <> '', false) AS has_name,
       coalesce(trim(genre, ' ') <> '', false) AS has_genre,
       coalesce(trim(certificate, ' ') <> '', false) AS has_cert,
       array_to_string([coalesce(cell, 'None') FOR cell IN [
           movie_rank::VARCHAR, movie_year::VARCHAR, rating::VARCHAR, run_time, tagline,
           budget::VARCHAR, box_office::VARCHAR]], '|') AS hashed_text,
       md5(hashed_text) AS hdiff,
       struct_pack(movie_rank, movie_year, rating, run_time, tagline, budget, box_office) AS payload
FROM (
    SELECT * EXCLUDE (delivered_at, movie_rank, movie_year, budget, box_office, rating),
           make_timestamp(epoch_us(delivered_at)) AS delivered_at,
           try_cast(regexp_extract(COLUMNS('^(movie_rank|movie_year|budget|box_office)$'),
                                   '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS '\1',
           try_cast(regexp_extract(rating, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS rating
    FROM movie_feed
)
