SELECT table_name, hash_key, min(ldts) AS ldts, NULL::VARCHAR AS hdiff
FROM movie_targets
WHERE table_name <> 'movie_sat'
GROUP BY table_name, hash_key
UNION ALL
SELECT 'movie_sat', hk_movie, delivered_at, hdiff
FROM movie_records
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_movie ORDER BY delivered_at)
