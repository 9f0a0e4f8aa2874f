SELECT hk_person, ldts, address, hdiff
FROM address_versions
LEFT JOIN (
    SELECT hk_person, max(ldts) AS stored_ldts, arg_max(hdiff, ldts) AS stored_hdiff
    FROM first_address_history
    GROUP BY hk_person
) USING (hk_person)
WHERE NOT in_first_load AND (stored_ldts IS NULL OR ldts > stored_ldts)
QUALIFY hdiff IS DISTINCT FROM
    coalesce(lag(hdiff) OVER (PARTITION BY hk_person ORDER BY ldts), stored_hdiff)
