-- DuckDB upper-cases letter by letter, so the sharp s is expanded beforehand.
SELECT *,
       md5(coalesce(test_field, 'None') || '|' || coalesce(firm, 'None')) AS hk_employer,
       md5(coalesce(job_title, 'None')) AS hk_job
FROM (
    SELECT row_id,
           nullif(regexp_replace(
               upper(replace(trim(COLUMNS('^(test_field|firm|job_.*)$'), ' '), 'ß', 'ss')),
               '^(NA|N/A|NULL|NONE)$', ''), '') AS '\1'
    FROM review_feed
)
