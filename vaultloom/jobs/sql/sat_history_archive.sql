SELECT IF(ldts < max(ldts) FILTER (ldts <= TIMESTAMP '2023-12-22') OVER (PARTITION BY hk_movie),
          'movie_sat_archive', 'movie_sat') AS table_name, *
FROM satellite_rows
