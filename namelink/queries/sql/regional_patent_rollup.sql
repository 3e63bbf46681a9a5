SELECT patent_year, area[1] AS area_level, area[2] AS province, area[3] AS city,
    count(DISTINCT patent_id) AS n_patents, count(DISTINCT company_id) AS n_companies, sum(credit) AS patent_credit
FROM (
    SELECT a.*, unnest([['city', province, city], ['province', province, ''], ['country', '', '']]) AS area
    FROM attribute_patents a JOIN registry_names USING (company_id) JOIN name_fields ON name = company_name
)
WHERE patent_year IS NOT NULL
GROUP BY 1, 2, 3, 4
