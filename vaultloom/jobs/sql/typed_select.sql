SELECT row_id, firm, date_review, overall_rating, work_life_balance, culture_values,
       diversity_inclusion, career_opp, comp_benefits, senior_mgmt,
       (cells_to_type - (date_review IS NOT NULL)::INT - list_count([
           overall_rating, work_life_balance, culture_values, diversity_inclusion, career_opp,
           comp_benefits, senior_mgmt]))::INT AS unreadable_cells
FROM review_rows
