-- Every string that some query treats as a name.
SELECT DISTINCT coalesce(name, '') AS name
FROM (
    SELECT unnest([company_name, replace(company_name, ' ', '')]) AS name FROM industry_company_info
    UNION ALL SELECT unnest([company_name, replace(company_name, ' ', '')]) FROM registry_changes
    UNION ALL SELECT unnest([patent_company, industry_company]) FROM reviewed_pairs
    UNION ALL SELECT patent_company FROM mentions
    UNION ALL SELECT name FROM listed_names
)
