-- The snapshot and every usable change, with the name that the company has afterwards.
SELECT company_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
    nullif(replace(company_name, ' ', ''), '') AS name, NULL::BIGINT AS successor_id
FROM industry_company_info
UNION
SELECT company_id, changed_at, change_id, replace(company_name, ' ', ''), NULL
FROM registry_changes WHERE change_type IN ('register', 'rename') AND replace(company_name, ' ', '') != ''
UNION
SELECT company_id, changed_at, change_id, NULL, if(change_type = 'merge', successor_id, NULL)
FROM registry_changes WHERE change_type IN ('cancel', 'merge')
