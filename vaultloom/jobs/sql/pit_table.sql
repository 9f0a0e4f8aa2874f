SELECT hk_movie, snapshot_ts,
       max(ldts) FILTER (table_name = 'movie_sat') AS sat_ldts,
       max(ldts) FILTER (table_name = 'movie_genre_link') AS genre_link_ldts,
       max(ldts) FILTER (table_name = 'movie_cert_link') AS cert_link_ldts
FROM vault_rows
JOIN generate_series(TIMESTAMP '2023-12-09', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)
    AS snapshots(snapshot_ts) ON ldts <= snapshot_ts
GROUP BY hk_movie, snapshot_ts
HAVING bool_or(table_name = 'movie_hub')
