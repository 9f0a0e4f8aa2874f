-- The stored satellite row that counts for each movie and load time.
SELECT *,
       struct_pack(movie_rank, movie_year, rating, run_time, tagline, budget, box_office) AS payload
FROM satellite_rows
QUALIFY row_number() OVER (
    PARTITION BY hk_movie, ldts
    ORDER BY hdiff DESC, movie_rank DESC NULLS LAST, movie_year DESC NULLS LAST,
             rating DESC NULLS LAST, run_time DESC NULLS LAST, tagline DESC NULLS LAST,
             budget DESC NULLS LAST, box_office DESC NULLS LAST, rsrc DESC, meta_is_deleted DESC,
             meta_job_instance_id DESC) = 1
