WITH cells AS (
    SELECT * FROM review_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, delivered_at))))
),
readable AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM review_rows)
    UNPIVOT (readable_cells FOR column_name IN (
        test_field, firm, date_review, job_title, current_status, job_location, overall_rating,
        work_life_balance, culture_values, diversity_inclusion, career_opp, comp_benefits,
        senior_mgmt, recommend, ceo_approv, outlook, headline, pros, cons, use_note))
)
SELECT column_name, count(cells.row_id) AS row_count, count(cells.row_id) - count(cell) AS null_cells,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_cells, count(DISTINCT cell) AS distinct_values,
       count(cell) - readable_cells AS unreadable_cells, max(length(cell))::INT AS max_length
FROM readable LEFT JOIN cells USING (column_name)
GROUP BY column_name, readable_cells
