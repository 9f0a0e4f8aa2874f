SELECT name AS table_name,
       (SELECT count(*) FROM movie_feed) AS source_rows,
       (SELECT count(*) FROM movie_targets t WHERE t.table_name = name) AS valid_rows,
       (SELECT count(DISTINCT hash_key) FROM movie_targets t WHERE t.table_name = name) AS distinct_keys,
       (SELECT count(*) FROM movie_inserts i WHERE i.table_name = name) AS would_insert
FROM unnest(['movie_hub', 'genre_hub', 'cert_hub', 'movie_genre_link', 'movie_cert_link',
             'movie_sat']) AS targets(name)
