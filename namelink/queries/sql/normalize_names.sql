SELECT company_id, form AS normalized_name
FROM industry_company_info
JOIN normal_forms ON name = coalesce(company_name, '')
