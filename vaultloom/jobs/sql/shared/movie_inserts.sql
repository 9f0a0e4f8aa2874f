-- What the movie feed adds to the stored vault.
SELECT table_name, hash_key, ldts, detail
FROM movie_targets ANTI JOIN vault_rows USING (table_name, hash_key)
WHERE table_name <> 'movie_sat'
QUALIFY row_number() OVER (PARTITION BY table_name, hash_key ORDER BY ldts, row_id) = 1
UNION ALL
SELECT 'movie_sat', r.hk_movie, r.delivered_at, r.hdiff
FROM movie_records r LEFT JOIN latest_versions v ON r.hk_movie = v.hk_movie
WHERE v.ldts IS NULL OR r.delivered_at > v.ldts
QUALIFY r.hdiff IS DISTINCT FROM coalesce(
    lag(r.hdiff) OVER (PARTITION BY r.hk_movie ORDER BY r.delivered_at),
    CASE WHEN NOT v.meta_is_deleted THEN v.hdiff END)
