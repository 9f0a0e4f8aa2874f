SELECT table_name, undone_job_id,
       count(*) FILTER (meta_job_instance_id = undone_job_id) AS rows_removed,
       count(*) FILTER (meta_job_instance_id < undone_job_id) AS rows_left,
       max(ldts) FILTER (meta_job_instance_id < undone_job_id) AS latest_ldts
FROM (
    SELECT unnest(['movie_hub', 'genre_hub', 'cert_hub', 'movie_genre_link', 'movie_cert_link',
                   'movie_sat']) AS table_name,
           (SELECT max(meta_job_instance_id) FROM vault_rows) AS undone_job_id
)
LEFT JOIN vault_rows USING (table_name)
GROUP BY table_name, undone_job_id
