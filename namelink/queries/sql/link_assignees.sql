SELECT patent_company, industry_company, sim FROM close_pairs WHERE clash IS NULL
