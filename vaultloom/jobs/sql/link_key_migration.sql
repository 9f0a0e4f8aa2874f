SELECT table_name, old_key, hk_movie, other_key, new_key,
       if(new_key IS NULL, 'orphan', 'rekeyed') AS status, count(*) AS row_count
FROM (
    SELECT table_name, hash_key AS old_key, hk_movie, other_key,
           CASE WHEN movie.hub IS NOT NULL AND other.hub IS NOT NULL
                THEN md5(coalesce(movie.name, 'None') || '|' || coalesce(other.name, 'None'))
           END AS new_key
    FROM vault_rows
    LEFT JOIN hub_names movie ON movie.hub = 'movie_hub' AND movie.hub_key = hk_movie
    LEFT JOIN hub_names other ON other.hub = other_hub AND other.hub_key = other_key
    WHERE table_name LIKE '%link'
)
WHERE new_key IS DISTINCT FROM old_key
GROUP BY ALL
