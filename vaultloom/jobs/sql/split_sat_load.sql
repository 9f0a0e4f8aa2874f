SELECT table_name, hk_movie, ldts, hdiff
FROM (
    SELECT table_name, hk_movie, delivered_at AS ldts,
           md5(array_to_string([coalesce(cell, 'None') FOR cell IN cells], '|')) AS hdiff
    FROM (
        SELECT 'movie_chart_sat' AS table_name, hk_movie, delivered_at,
               [movie_rank::VARCHAR, movie_year::VARCHAR, rating::VARCHAR, box_office::VARCHAR] AS cells
        FROM movie_records
        UNION ALL
        SELECT 'movie_facts_sat', hk_movie, delivered_at,
               [movie_year::VARCHAR, run_time, tagline, budget::VARCHAR]
        FROM movie_records
    )
)
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY table_name, hk_movie ORDER BY ldts)
