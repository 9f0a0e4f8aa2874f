SELECT table_name, hash_key, hk_employer, count(*) AS rows_removed
FROM site_vault
WHERE hk_employer IN (SELECT md5(coalesce(test_field, 'None') || '|' || coalesce(firm, 'None')) FROM erasure_requests)
GROUP BY ALL
