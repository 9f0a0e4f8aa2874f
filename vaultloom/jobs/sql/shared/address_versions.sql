-- The sighting that counts for each person and time within each of the two loads.
SELECT hk_person, ldts, address, hdiff, in_first_load
FROM sightings
QUALIFY row_number() OVER (PARTITION BY in_first_load, hk_person, ldts ORDER BY row_id DESC) = 1
