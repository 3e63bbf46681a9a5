WITH reparsed AS (
    SELECT n.name, province, city, district, core FROM normal_forms n JOIN name_fields f ON f.name = n.form
)
SELECT patent_company, industry_company, sim, clash IS NOT NULL AS recovered
FROM close_pairs JOIN reparsed a ON a.name = patent_company JOIN reparsed b ON b.name = industry_company
WHERE (a.province IN ('', b.province) OR b.province = '') AND (a.city IN ('', b.city) OR b.city = '')
    AND (a.district IN ('', b.district) OR b.district = '') AND (a.core IN ('', b.core) OR b.core = '')
