SELECT hk_movie, latest.ldts AS deleted_at,
       count(*) FILTER (table_name = 'movie_hub') AS hub_rows,
       count(*) FILTER (table_name = 'movie_genre_link') AS genre_link_rows,
       count(*) FILTER (table_name = 'movie_cert_link') AS cert_link_rows,
       count(*) FILTER (table_name = 'movie_sat') AS sat_rows
FROM latest_versions latest JOIN vault_rows USING (hk_movie)
WHERE latest.meta_is_deleted
GROUP BY hk_movie, latest.ldts
