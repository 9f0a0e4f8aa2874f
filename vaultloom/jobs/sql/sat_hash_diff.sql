SELECT row_id, hk_movie, hdiff FROM movie_rows
