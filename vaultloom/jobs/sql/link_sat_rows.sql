SELECT lk_job_review, date_review, current_status, overall_rating, work_life_balance, culture_values,
       diversity_inclusion, career_opp, comp_benefits, senior_mgmt, recommend, ceo_approv, outlook,
       headline, pros, cons, use_note, hdiff, run.*
FROM review_rows JOIN run_values run ON rsrc = 'reviews'
