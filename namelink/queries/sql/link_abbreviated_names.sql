WITH short AS (SELECT company_name, replace(company_name, ' ', '') AS bare FROM assignee_names)
SELECT company_name AS patent_company, name AS industry_company,
    count(*) OVER (PARTITION BY company_name) AS n_candidates
FROM short JOIN parsed_sides ON bare[:2] = brand[:2] AND starts_with(bare, brand)
WHERE side = 'registry' AND length(brand) >= 2 AND bare != name
    AND regexp_matches(
        trade, '(?s)' || array_to_string(
            list_transform(string_split(bare[length(brand) + 1:], ''), lambda c: regexp_escape(c)), '.*'
        )
    )
