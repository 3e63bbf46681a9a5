SELECT company_id, company_name, province, city, district, core, count(term)::INTEGER AS n_terms,
    coalesce(sum(weight), 0) AS weight_sum
FROM merge_registry_changes JOIN name_fields ON name = company_name LEFT JOIN name_weights USING (name)
GROUP BY ALL
