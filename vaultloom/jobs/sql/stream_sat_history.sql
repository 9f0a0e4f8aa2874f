SELECT hk_person, ldts AS valid_from, lead(ldts) OVER (PARTITION BY hk_person ORDER BY ldts) AS valid_to,
       address
FROM (
    SELECT * FROM (
        SELECT * FROM sightings
        QUALIFY row_number() OVER (PARTITION BY hk_person, ldts ORDER BY row_id DESC) = 1
    )
    WINDOW history AS (PARTITION BY hk_person ORDER BY ldts)
    QUALIFY row_number() OVER history = 1 OR address IS DISTINCT FROM lag(address) OVER history
)
