-- DuckDB upper-cases one character to one character, so the common expansions are spelled out.
WITH bare AS (
    SELECT name, regexp_replace(regexp_replace(replace(name, ' ', ''), '\([^(]*\)$', ''), '（[^（]*）$', '') AS text
    FROM all_names
), plain AS (
    SELECT name, regexp_replace(text, '[!-/:-@\[\]-`{-~，。、【】“”：；（）《》‘’？！⑦℃￥＄º]', '', 'g') AS text
    FROM bare
)
SELECT name,
    translate(upper(text.replace('ß', 'SS').replace('ﬁ', 'FI').replace('ﬂ', 'FL')), '0123456789', '零一二三四五六七八九') AS form
FROM plain
