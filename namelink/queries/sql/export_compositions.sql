SELECT company_name, json_object(
    'province', province, 'city', city, 'district', district, 'core', core
)::VARCHAR AS composition_json,
    province, city, district, core
FROM assignee_names
JOIN name_fields ON name = company_name
