SELECT company_id, p.province, p.city, p.district, p.province != w.province OR p.city != w.city AS inferred
FROM parse_names p
JOIN extract_places w USING (company_id)
