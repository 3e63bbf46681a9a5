WITH listed AS (SELECT suffix, min(list_pos) AS list_pos FROM legal_suffixes WHERE suffix != '' GROUP BY 1),
records AS (SELECT head_office, legal_form FROM industry_company_info JOIN name_endings ON name = company_name)
SELECT suffix, list_pos, count(head_office) AS n_ending, count(*) FILTER (legal_form = suffix) AS n_chosen
FROM listed LEFT JOIN records ON ends_with(head_office, suffix)
GROUP BY 1, 2
