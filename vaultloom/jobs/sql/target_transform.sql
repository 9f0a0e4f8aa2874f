SELECT hk_movie, delivered_at AS ldts, rating,
       try_cast(box_office::HUGEINT - budget AS BIGINT) AS profit,
       CASE WHEN regexp_full_match(run_time, '\d{1,4}h \d{1,4}m')
            THEN split_part(run_time, 'h', 1)::INT * 60 + rtrim(split_part(run_time, ' ', 2), 'm')::INT
            WHEN regexp_full_match(run_time, '\d{1,4}h') THEN rtrim(run_time, 'h')::INT * 60
            WHEN regexp_full_match(run_time, '\d{1,4}m') THEN rtrim(run_time, 'm')::INT
       END AS run_minutes
FROM movie_rows
WHERE rating IS NOT NULL
