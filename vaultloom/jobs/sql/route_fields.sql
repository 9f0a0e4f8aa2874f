SELECT row_id, payload.* FROM movie_rows
