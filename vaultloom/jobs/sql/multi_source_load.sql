SELECT md5(person_name) AS hk_person, person_name,
       make_timestamp(epoch_us(min(delivered_at))) AS ldts,
       first(source ORDER BY delivered_at, source) AS rsrc,
       count(DISTINCT source)::INT AS source_count
FROM (
    SELECT person_name, delivered_at, 'addresses' AS source FROM address_feed
    UNION ALL
    SELECT trim(unnest(string_split(directors, ',')), ' '), delivered_at, 'movies' FROM movie_feed
)
WHERE trim(person_name, ' ') <> ''
GROUP BY person_name
