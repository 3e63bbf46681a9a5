SELECT name_a AS patent_company, name_b AS industry_company, cosine, sim, clash,
    row_number() OVER (PARTITION BY name_a ORDER BY sim DESC, name_b)::INTEGER AS candidate_rank
FROM similar_names
WHERE name_a IN (SELECT company_name FROM assignee_names) AND name_b IN (SELECT company_name FROM registry_names)
