-- Stem, legal form and branch tail of every name, as written and in normal form.
WITH marked AS (
    SELECT name, regexp_replace(name, '经济技术开发区|高新技术产业开发区', '', 'g') AS text,
        regexp_extract(text, '(?s)^.*?(?:集团|公司|站|矿|厂)(.*)$', 1) AS remainder,
        '分公司|支行|网点|办事处|代表处|分理处|服务厅|部|药房|经销点|停车区|储蓄所|农场|营业所|洗煤厂|饭庄' AS branch_words
    FROM (SELECT DISTINCT unnest([name, form]) AS name FROM normal_forms)
), branched AS (
    SELECT name,
        if(
            regexp_matches(text, branch_words) AND regexp_matches(remainder, '(' || branch_words || '|分厂)$'), remainder,
            ''
        ) AS branch_tail,
        text[:length(text) - length(branch_tail)] AS head_office
    FROM marked
)
SELECT name, head_office, branch_tail,
    coalesce(
        (SELECT arg_min(suffix, list_pos) FROM legal_suffixes WHERE suffix != '' AND ends_with(head_office, suffix)), ''
    ) AS legal_form
FROM branched
