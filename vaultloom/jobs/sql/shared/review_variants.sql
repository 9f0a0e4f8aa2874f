-- The review feed with typed cells, hash keys and hash difference: once as it is, and once
-- from_csv, where an empty cell has become null.
SELECT *,
       coalesce(test_field, 'None') || '|' || coalesce(firm, 'None') AS employer_text,
       employer_text || '|' || coalesce(job_title, 'None') AS link_text,
       md5(employer_text) AS hk_employer,
       md5(coalesce(job_title, 'None')) AS hk_job,
       md5(coalesce(job_location, 'None')) AS hk_location,
       md5(link_text) AS lk_job_review,
       coalesce(trim(test_field, ' ') <> '' OR trim(firm, ' ') <> '', false) AS has_employer,
       coalesce(trim(job_title, ' ') <> '', false) AS has_job,
       coalesce(trim(job_location, ' ') <> '', false) AS has_location,
       md5(array_to_string([coalesce(cell, 'None') FOR cell IN [
           date_review::VARCHAR, current_status] || [
           rtrim(rtrim(grade::VARCHAR, '0'), '.') FOR grade IN [
               overall_rating, work_life_balance, culture_values, diversity_inclusion, career_opp,
               comp_benefits, senior_mgmt]] || [
           recommend, ceo_approv, outlook, headline, pros, cons, use_note]], '|')) AS hdiff
FROM (
    SELECT COLUMNS('^(row_id|delivered_at|from_csv|test_field|firm|job_.*|current_status)$'),
           recommend, ceo_approv, outlook, headline, pros, cons, use_note,
           CASE WHEN ltrim(date_review, ' ') >= '0001'
                THEN try_cast(regexp_extract(date_review, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
           END AS date_review,
           try_cast(regexp_extract(COLUMNS('^(.*_(rating|balance|values|inclusion|opp|benefits|mgmt))$'),
                                   '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(38, 9)) AS '\1',
           list_count([date_review, overall_rating, work_life_balance, culture_values,
                       diversity_inclusion, career_opp, comp_benefits, senior_mgmt]) AS cells_to_type
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at), false AS from_csv
        FROM review_feed
        UNION ALL
        SELECT row_id, make_timestamp(epoch_us(delivered_at)),
               nullif(COLUMNS(* EXCLUDE (row_id, delivered_at)), ''), true
        FROM review_feed
    )
)
