SELECT patent_company, industry_company, sim FROM close_pairs WHERE candidate_rank <= 10 AND clash IS NULL
