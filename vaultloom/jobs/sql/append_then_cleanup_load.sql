SELECT table_name, hash_key, min(ldts) AS ldts, hdiff, (sum(appended) - 1)::BIGINT AS rows_removed
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY table_name, hash_key ORDER BY ldts)
           - row_number() OVER (PARTITION BY table_name, hash_key, hdiff ORDER BY ldts) AS streak
    FROM (
        SELECT table_name, hash_key, ldts, count(*) AS appended,
               max(detail) FILTER (table_name = 'movie_sat') AS hdiff
        FROM movie_targets
        WHERE table_name IN ('movie_hub', 'movie_genre_link', 'movie_sat')
        GROUP BY table_name, hash_key, ldts
    )
)
GROUP BY table_name, hash_key, hdiff, streak
