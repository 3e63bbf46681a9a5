-- Every organisation named in a patent row, with its place in that row's list.
SELECT *
FROM (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS patent_company, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT *, regexp_split_to_array(chr_assignee, '[;；]') AS pieces FROM patent_base_info)
    WHERE chr_assigneetype IN ('企业', '大专院校', '科研单位', '机关团体')
)
WHERE patent_company != ''
