SELECT old_key, new_key, count(new_key) OVER (PARTITION BY new_key) AS merged_keys, child_rows
FROM (
    SELECT hk_movie AS old_key,
           md5(nullif(upper(replace(trim(min(movie_name), ' '), 'ß', 'ss')), '')) AS new_key,
           count(*) FILTER (table_name <> 'movie_hub') AS child_rows
    FROM vault_rows
    WHERE hk_movie IS NOT NULL
    GROUP BY hk_movie
)
