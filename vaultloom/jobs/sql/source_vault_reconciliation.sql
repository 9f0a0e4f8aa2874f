SELECT hk_movie,
       CASE WHEN vault.ldts IS NULL THEN 'source_only'
            WHEN chart.row_id IS NULL THEN 'vault_only'
            WHEN chart.payload IS DISTINCT FROM vault.payload THEN 'different'
            ELSE 'equal'
       END AS status,
       hk_movie IN (SELECT hub.hk_movie FROM stored_movie_hub hub) AS in_hub
FROM (SELECT * FROM movie_records WHERE delivered_at = (SELECT max(delivered_at) FROM movie_rows)) chart
FULL JOIN (SELECT * FROM latest_versions WHERE NOT meta_is_deleted) vault USING (hk_movie)
