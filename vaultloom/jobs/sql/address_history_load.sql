SELECT hk_person, person_name, min(v.ldts) OVER (PARTITION BY hk_person) AS hub_ldts, address, hdiff,
       v.ldts, rsrc, meta_is_deleted, meta_job_instance_id
FROM (
    -- The feed arrives as CSV, where an empty cell is null.
    SELECT * REPLACE (nullif(address, '') AS address, if(address = '', md5('None'), hdiff) AS hdiff)
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY hk_person, ldts ORDER BY row_id DESC) = 1
) v
JOIN run_values ON rsrc = 'addresses'
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_person ORDER BY v.ldts)
