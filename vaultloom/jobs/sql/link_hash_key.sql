SELECT row_id, lk_movie_genre, lk_movie_cert FROM movie_rows
