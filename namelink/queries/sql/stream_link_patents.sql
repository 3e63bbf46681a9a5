SELECT DISTINCT patent_id, patent_company, industry_company, company_id, sim
FROM mentions JOIN best_match USING (patent_company)
