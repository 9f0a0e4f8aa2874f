SELECT * FROM satellite_rows
WHERE ldts >= TIMESTAMP '2023-12-12' AND ldts < TIMESTAMP '2023-12-24 02:00:00'
