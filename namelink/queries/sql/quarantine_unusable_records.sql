WITH lists AS (
    SELECT chr_assignee, max(form) AS any_form FROM mentions JOIN normal_forms ON name = patent_company GROUP BY 1
), screened AS (
    SELECT 'registry' AS source_name, company_id AS record_id,
        CASE WHEN replace(name, ' ', '') = '' THEN 'no_name' WHEN form = '' THEN 'name_vanishes' END AS reason
    FROM industry_company_info JOIN normal_forms ON name = coalesce(company_name, '')
    UNION ALL
    SELECT 'patents', patent_id,
        CASE WHEN coalesce(chr_assigneetype, '') NOT IN ('企业', '大专院校', '科研单位', '机关团体') THEN 'type_excluded'
             WHEN any_form IS NULL THEN 'no_name'
             WHEN any_form = '' THEN 'name_vanishes' END
    FROM patent_base_info LEFT JOIN lists USING (chr_assignee)
)
SELECT *, count(*) AS n_rows FROM screened WHERE reason IS NOT NULL GROUP BY 1, 2, 3
