SELECT company_id, province, city, district, core
FROM split_legal_form
JOIN stem_parts USING (stem)
