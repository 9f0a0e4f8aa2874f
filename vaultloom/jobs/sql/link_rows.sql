SELECT lk_movie_genre, hk_movie, hk_genre, run.* FROM movie_rows JOIN run_values run ON rsrc = 'movies'
