-- The least business key of every stored hub key.
SELECT table_name AS hub, hash_key AS hub_key, min(detail) AS name
FROM vault_rows
WHERE table_name LIKE '%hub'
GROUP BY ALL
