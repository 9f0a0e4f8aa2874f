SELECT row_id, person_name, ldts,
       max(ldts) OVER (ORDER BY delivered_at::DATE
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
           - INTERVAL 24 HOUR AS watermark
FROM sightings
QUALIFY ldts < watermark
