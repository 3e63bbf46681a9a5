SELECT patent_company, industry_company, sim, clash[1] AS conflict_field, clash[2] AS patent_value,
    clash[3] AS industry_value
FROM close_pairs
WHERE candidate_rank <= 10 AND clash IS NOT NULL
