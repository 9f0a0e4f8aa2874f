SELECT hk_movie, ldts AS valid_from, lead(ldts) OVER history AS valid_to,
       row_number() OVER history AS version_no, hdiff, meta_is_deleted,
       valid_to IS NULL AND NOT meta_is_deleted AS is_current
FROM satellite_versions
WINDOW history AS (PARTITION BY hk_movie ORDER BY ldts)
