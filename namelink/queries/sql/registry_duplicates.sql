SELECT name_a, name_b, sim
FROM similar_names
JOIN registry_names a ON a.company_name = name_a
JOIN registry_names b ON b.company_name = name_b
WHERE name_a < name_b AND clash IS NULL
