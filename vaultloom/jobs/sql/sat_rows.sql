SELECT hk_movie, payload.*, hdiff, run.* FROM movie_rows JOIN run_values run ON rsrc = 'movies'
