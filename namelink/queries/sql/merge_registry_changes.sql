SELECT company_id, name AS company_name, change_id AS last_change_id FROM final_states WHERE name IS NOT NULL
