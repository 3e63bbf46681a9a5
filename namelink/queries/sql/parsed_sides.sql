SELECT 'registry' AS side, f.* FROM registry_names JOIN name_fields f ON name = company_name
UNION ALL
SELECT 'assignee', f.* FROM assignee_names JOIN name_fields f ON name = company_name
