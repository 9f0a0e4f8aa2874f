WITH in_force AS (
    SELECT * FROM sightings WHERE ldts <= TIMESTAMP '2024-01-10'
)
SELECT person_name, earlier.address AS address_then, earlier.ldts AS ldts_then,
       today.address AS address_now, today.ldts AS ldts_now,
       earlier.ldts IS NULL OR earlier.address IS DISTINCT FROM today.address AS restated
FROM (
    SELECT * FROM in_force
    QUALIFY row_number() OVER (PARTITION BY person_name ORDER BY ldts DESC, row_id DESC) = 1
) today
LEFT JOIN (
    SELECT * FROM in_force
    WHERE delivered_at <= TIMESTAMP '2024-01-10'
    QUALIFY row_number() OVER (PARTITION BY person_name ORDER BY ldts DESC, row_id DESC) = 1
) earlier USING (person_name)
