SELECT company_id, stem, legal_form, branch_tail, suffix
FROM industry_company_info
JOIN name_stems ON name = coalesce(company_name, '')
