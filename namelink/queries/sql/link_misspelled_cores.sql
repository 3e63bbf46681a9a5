-- One edit leaves either the first two or the last two characters of such a core as they are.
WITH cored AS (SELECT *, unnest([core[:2], core[-2:]]) AS edge FROM parsed_sides WHERE length(core) >= 4)
SELECT DISTINCT a.name AS patent_company, b.name AS industry_company, a.core AS patent_core, b.core AS industry_core
FROM cored a JOIN cored b USING (edge)
WHERE a.side = 'assignee' AND b.side = 'registry' AND a.core != b.core AND abs(length(a.core) - length(b.core)) <= 1
    AND (a.province IN ('', b.province) OR b.province = '') AND (a.city IN ('', b.city) OR b.city = '')
    AND (a.district IN ('', b.district) OR b.district = '')
    AND list_bool_or(list_transform(range(length(a.core) + 1), lambda same:
        a.core[:same] = b.core[:same]
        AND (a.core[same + 2:] IN (b.core[same + 1:], b.core[same + 2:]) OR a.core[same + 1:] = b.core[same + 2:])
    ))
