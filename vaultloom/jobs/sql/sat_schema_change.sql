SELECT hk_movie, ldts, NULL::VARCHAR AS directors, hdiff FROM satellite_rows
UNION ALL
SELECT r.hk_movie, r.delivered_at, r.directors, r.extended
FROM (SELECT *, md5(hashed_text || '|' || coalesce(directors, 'None')) AS extended FROM movie_records) r
LEFT JOIN latest_versions v ON r.hk_movie = v.hk_movie
WHERE v.ldts IS NULL OR r.delivered_at > v.ldts
QUALIFY r.extended IS DISTINCT FROM coalesce(
    lag(r.extended) OVER (PARTITION BY r.hk_movie ORDER BY r.delivered_at),
    CASE WHEN NOT v.meta_is_deleted THEN v.hdiff END)
