SELECT credited.row_id, credited.person_name, credited.delivered_at, address, ldts AS address_ldts
FROM (
    SELECT DISTINCT row_id, delivered_at, trim(unnest(string_split(directors, ',')), ' ') AS person_name
    FROM movie_rows
) credited
ASOF LEFT JOIN (
    SELECT person_name, ldts, address FROM sightings
    QUALIFY row_number() OVER (PARTITION BY person_name, ldts ORDER BY row_id DESC) = 1
) seen ON seen.person_name = credited.person_name AND credited.delivered_at >= seen.ldts
WHERE credited.person_name <> ''
