SELECT replace(company_name, ' ', '') AS company_name, min(company_id) AS company_id, count(*) AS n_records
FROM industry_company_info
WHERE replace(company_name, ' ', '') != ''
GROUP BY 1
