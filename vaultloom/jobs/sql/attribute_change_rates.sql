WITH steps AS (
    SELECT movie_name,
           [a.movie_rank IS DISTINCT FROM b.movie_rank, a.movie_year IS DISTINCT FROM b.movie_year,
            a.rating IS DISTINCT FROM b.rating, a.run_time IS DISTINCT FROM b.run_time,
            a.tagline IS DISTINCT FROM b.tagline, a.budget IS DISTINCT FROM b.budget,
            a.box_office IS DISTINCT FROM b.box_office] AS differs
    FROM (
        SELECT movie_name, lag(payload) OVER history AS a, payload AS b
        FROM movie_records
        WINDOW history AS (PARTITION BY movie_name ORDER BY delivered_at)
        QUALIFY row_number() OVER history > 1
    )
)
SELECT attribute, count(movie_name) AS comparisons, count(*) FILTER (differs[place]) AS changes,
       count(*) FILTER (differs[place] AND list_sum(differs::INT[]) = 1) AS sole_changes,
       count(DISTINCT movie_name) FILTER (differs[place]) AS movies_changed,
       changes / nullif(comparisons, 0) AS change_rate
FROM (VALUES (1, 'movie_rank'), (2, 'movie_year'), (3, 'rating'), (4, 'run_time'), (5, 'tagline'),
             (6, 'budget'), (7, 'box_office')) AS attributes(place, attribute)
LEFT JOIN steps ON true
GROUP BY attribute
