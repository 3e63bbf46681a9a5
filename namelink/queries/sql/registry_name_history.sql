WITH instants AS (
    SELECT *
    FROM company_states
    QUALIFY row_number() OVER (PARTITION BY company_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM instants
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY company_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)::INTEGER AS period_no,
    name AS company_name, changed_at AS valid_from, valid_to
FROM periods
WHERE name IS NOT NULL
