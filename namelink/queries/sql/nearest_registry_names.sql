SELECT patent_company, industry_company, sim, candidate_rank FROM close_pairs WHERE candidate_rank <= 10
