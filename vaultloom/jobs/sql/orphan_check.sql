SELECT table_name AS child_table, hub AS parent_table, hub_key AS missing_key,
       count(*) AS orphan_rows, min(ldts) AS first_ldts
FROM (
    SELECT table_name, 'movie_hub' AS hub, hk_movie AS hub_key, ldts
    FROM vault_rows WHERE table_name NOT LIKE '%hub'
    UNION ALL
    SELECT table_name, other_hub, other_key, ldts FROM vault_rows WHERE table_name LIKE '%link'
)
ANTI JOIN hub_names USING (hub, hub_key)
GROUP BY ALL
