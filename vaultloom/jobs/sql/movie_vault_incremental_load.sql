SELECT table_name, hash_key, ldts, detail FROM movie_inserts
