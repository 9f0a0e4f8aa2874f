SELECT hk_movie, ldts, hdiff AS old_hdiff,
       md5(array_to_string([coalesce(cell, 'None') FOR cell IN [
           movie_rank::VARCHAR, movie_year::VARCHAR, rating::VARCHAR, run_time, tagline,
           budget::VARCHAR, box_office::VARCHAR]], '|')) AS new_hdiff
FROM satellite_rows
WHERE new_hdiff <> hdiff
