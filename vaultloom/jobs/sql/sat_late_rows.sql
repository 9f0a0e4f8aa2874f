SELECT hk_person, ldts, address, hdiff
FROM (
    SELECT * FROM first_address_history
    UNION ALL
    SELECT * FROM address_versions ANTI JOIN first_address_history USING (hk_person, ldts)
    WHERE NOT in_first_load
)
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_person ORDER BY ldts)
    AND NOT in_first_load
