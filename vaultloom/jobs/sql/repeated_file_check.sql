SELECT file_id, content_hash,
       first(file_id) OVER (PARTITION BY content_hash ORDER BY modified_at, file_id) AS first_file_id,
       first_file_id <> file_id AS is_repeat
FROM (SELECT file_id, modified_at, md5(file_bytes) AS content_hash FROM movie_files)
