-- The texts that are vectorised as they stand, stripped.
SELECT source, id, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
FROM (
    SELECT 'corpus' AS source, line_id AS id, line_text AS text FROM corpus_lines
    UNION SELECT 'scope', company_id, business_scope FROM industry_company_info
    UNION SELECT 'change', change_id, company_name FROM registry_changes WHERE change_type IN ('register', 'rename')
)
WHERE text IS NOT NULL
