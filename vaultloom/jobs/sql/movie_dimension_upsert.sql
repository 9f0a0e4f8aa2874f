WITH known AS (
    SELECT hk_movie, ldts, payload FROM latest_versions WHERE NOT meta_is_deleted
),
writes AS (
    SELECT * FROM (
        SELECT *, true AS was_stored FROM known
        UNION ALL
        SELECT hk_movie, delivered_at, r.payload, false
        FROM movie_records r LEFT JOIN known USING (hk_movie)
        WHERE ldts IS NULL OR delivered_at > ldts
    )
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY hk_movie ORDER BY ldts)
)
SELECT hk_movie, payload.*, ldts,
       CASE WHEN was_stored THEN 'stored'
            WHEN count(*) OVER (PARTITION BY hk_movie) = 1 THEN 'inserted'
            ELSE 'updated'
       END AS last_action
FROM writes
QUALIFY ldts = max(ldts) OVER (PARTITION BY hk_movie)
