SELECT * FROM company_states
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
