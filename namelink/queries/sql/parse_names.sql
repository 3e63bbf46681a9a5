SELECT company_id, province, city, district, brand, trade, suffix, core
FROM industry_company_info
JOIN name_fields ON name = coalesce(company_name, '')
