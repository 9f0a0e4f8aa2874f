SELECT hash_key AS hk_movie, detail AS movie_name, ldts FROM movie_inserts WHERE table_name = 'movie_hub'
