WITH changes AS (
    SELECT hk_movie, delivered_at, delivered_at < TIMESTAMP '2024-01-16' AS early FROM movie_records
    QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY early, hk_movie ORDER BY delivered_at)),
loaded AS (
    SELECT table_name, early, min(ldts) AS ldts
    FROM (SELECT *, ldts < TIMESTAMP '2024-01-16' AS early FROM movie_targets WHERE table_name <> 'movie_sat')
    GROUP BY table_name, early, hash_key
    UNION ALL SELECT 'movie_sat', early, delivered_at FROM changes
    UNION ALL SELECT 'other_hub', unnest([true, false]), ldts FROM vault_rows WHERE table_name = 'movie_hub'),
listed AS (
    SELECT run_no, run_no < 3 AS early, unnest(
        ['movie_hub', 'genre_hub', 'cert_hub', 'movie_genre_link', 'movie_cert_link', 'movie_sat', 'other_hub']) AS table_name
    FROM (VALUES (1), (2), (3)) runs(run_no))
SELECT run_no, table_name, run_no <> 2 AND table_name <> 'other_hub' AS created,
       count(ldts) AS row_count, min(ldts) AS first_ldts, max(ldts) AS last_ldts
FROM listed LEFT JOIN loaded USING (table_name, early)
WHERE run_no > 1 OR table_name <> 'other_hub'
GROUP BY ALL
