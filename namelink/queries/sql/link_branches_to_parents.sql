WITH tails AS (SELECT name, company_id, branch_tail FROM registry_names JOIN name_endings ON name = company_name)
SELECT b.name AS branch_name, b.branch_tail, max(p.name) AS parent_name, arg_max(p.company_id, p.name) AS parent_id
FROM tails b LEFT JOIN tails p ON p.name[1] = b.name[1] AND starts_with(b.name, p.name) AND p.branch_tail = ''
WHERE b.branch_tail != ''
GROUP BY 1, 2
