WITH years AS (SELECT patent_id, year(min(published_at))::INTEGER AS patent_year FROM patent_base_info GROUP BY 1)
SELECT patent_id, company_id, patent_year, max(sim) AS sim, 1 / count(*) OVER (PARTITION BY patent_id) AS credit
FROM mentions JOIN best_match USING (patent_company) JOIN years USING (patent_id)
WHERE company_id IS NOT NULL
GROUP BY 1, 2, 3
