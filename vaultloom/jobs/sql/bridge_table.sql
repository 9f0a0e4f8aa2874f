SELECT hk_movie, hk_genre, hk_cert,
       make_timestamp(epoch_us(greatest(genres.since, certificates.since))) AS known_from
FROM (SELECT hk_movie, hk_genre, min(ldts) AS since FROM stored_movie_genre_link GROUP BY ALL) genres
JOIN (SELECT hk_movie, hk_cert, min(ldts) AS since FROM stored_movie_cert_link GROUP BY ALL)
    certificates USING (hk_movie)
WHERE hk_movie IN (SELECT hub.hk_movie FROM stored_movie_hub hub)
