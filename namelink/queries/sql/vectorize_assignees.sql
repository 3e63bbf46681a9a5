SELECT company_name, coalesce(term, '') AS term, coalesce(weight, 0) AS weight, province, city, district, core
FROM assignee_names JOIN name_fields ON name = company_name LEFT JOIN name_weights USING (name)
