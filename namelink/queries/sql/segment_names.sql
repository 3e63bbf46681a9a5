SELECT company_id, token_no, token, tag
FROM industry_company_info
JOIN text_tokens ON text = company_name
