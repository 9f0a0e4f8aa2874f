SELECT md5(movie_name || '|' || person_name || '|' || credit_role) AS lk_credit, hk_movie,
       md5(person_name) AS hk_person, person_name, credit_role, delivered_at AS ldts
FROM (
    SELECT *, trim(unnest(string_split(entries, ',')), ' ') AS person_name
    FROM (
        SELECT movie_name, hk_movie, delivered_at,
               unnest(['cast', 'director', 'writer']) AS credit_role,
               unnest([casts, directors, writers]) AS entries
        FROM movie_rows
        WHERE has_name
    )
)
WHERE person_name <> ''
QUALIFY row_number() OVER (PARTITION BY lk_credit ORDER BY delivered_at, person_name) = 1
