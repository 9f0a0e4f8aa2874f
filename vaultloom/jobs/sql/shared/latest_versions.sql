-- Each movie's last stored version, even if it is a deletion mark.
SELECT * FROM satellite_versions QUALIFY ldts = max(ldts) OVER (PARTITION BY hk_movie)
