WITH true_history AS (
    SELECT * FROM (SELECT hk_person, ldts, arg_max(hdiff, row_id) AS hdiff FROM sightings GROUP BY ALL)
    QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_person ORDER BY ldts)
)
SELECT hk_person, ldts, 'insert' AS action, hdiff
FROM true_history ANTI JOIN first_address_history USING (hk_person, ldts, hdiff)
UNION ALL
SELECT hk_person, ldts, 'delete', hdiff
FROM first_address_history ANTI JOIN true_history USING (hk_person, ldts, hdiff)
