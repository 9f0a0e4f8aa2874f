-- The stored movie satellite, with its load time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ldts)) AS ldts) FROM stored_movie_sat
