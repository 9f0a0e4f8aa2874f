WITH steps AS (
    SELECT lag(delivered_at) OVER (ORDER BY delivered_at) AS earlier, delivered_at AS later
    FROM (SELECT DISTINCT delivered_at FROM movie_rows)
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT later, movie_name, a.row_id AS old_row, b.row_id AS new_row,
           concat_ws(',',
               if(a.movie_rank IS DISTINCT FROM b.movie_rank, 'movie_rank', NULL),
               if(a.movie_year IS DISTINCT FROM b.movie_year, 'movie_year', NULL),
               if(a.rating IS DISTINCT FROM b.rating, 'rating', NULL),
               if(a.genre IS DISTINCT FROM b.genre, 'genre', NULL),
               if(a.certificate IS DISTINCT FROM b.certificate, 'certificate', NULL),
               if(a.run_time IS DISTINCT FROM b.run_time, 'run_time', NULL),
               if(a.tagline IS DISTINCT FROM b.tagline, 'tagline', NULL),
               if(a.budget IS DISTINCT FROM b.budget, 'budget', NULL),
               if(a.box_office IS DISTINCT FROM b.box_office, 'box_office', NULL)) AS differing
    FROM (SELECT * FROM movie_records JOIN steps ON delivered_at = earlier) a
    FULL JOIN (SELECT * FROM movie_records JOIN steps ON delivered_at = later) b USING (later, movie_name)
)
SELECT later AS delivered_at, movie_name,
       CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_fields
FROM compared
WHERE old_row IS NULL OR new_row IS NULL OR differing <> ''
