-- The row that counts for each named movie and delivery.
SELECT * FROM movie_rows
WHERE has_name
QUALIFY row_id = max(row_id) OVER (PARTITION BY movie_name, delivered_at)
