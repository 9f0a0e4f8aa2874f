-- The address rows that have a name and a readable time.
SELECT *, md5(person_name) AS hk_person, md5(coalesce(address, 'None')) AS hdiff,
       delivered_at < TIMESTAMP '2024-01-16' AS in_first_load
FROM (
    SELECT row_id, make_timestamp(epoch_us(delivered_at)) AS delivered_at, person_name, address,
           try_cast(CASE length(trim(ldts)) WHEN 4 THEN trim(ldts) || '-01-01'
                                            WHEN 7 THEN trim(ldts) || '-01'
                                            ELSE trim(ldts) END AS TIMESTAMP) AS ldts
    FROM address_feed
    WHERE trim(person_name, ' ') <> ''
      AND regexp_full_match(
          ldts, ' *\d{4}(-\d\d(-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d([.]\d{1,6})?)?)?)? *')
)
WHERE ldts >= TIMESTAMP '0001-01-01'
