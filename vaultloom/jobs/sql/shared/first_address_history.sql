-- The changes that the first address load stores.
SELECT * FROM address_versions
WHERE in_first_load
QUALIFY hdiff IS DISTINCT FROM lag(hdiff) OVER (PARTITION BY hk_person ORDER BY ldts)
