SELECT hk_person, person_name, address, ldts, row_id
FROM sightings
QUALIFY row_number() OVER (PARTITION BY hk_person ORDER BY ldts DESC, row_id DESC) = 1
