SELECT *, head_office[:length(head_office) - length(legal_form)] AS stem,
    translate(legal_form || branch_tail, '()（）', '') AS suffix
FROM name_endings
