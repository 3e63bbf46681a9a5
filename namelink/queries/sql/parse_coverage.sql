SELECT side,
    concat_ws(',',
        if(province = '', NULL, 'province'), if(city = '', NULL, 'city'), if(district = '', NULL, 'district'),
        if(brand = '', NULL, 'brand'), if(trade = '', NULL, 'trade'), if(suffix = '', NULL, 'suffix'),
        if(core = '', NULL, 'core')
    ) AS filled_fields,
    count(*) AS n_names, count(*) / sum(count(*)) OVER (PARTITION BY side) AS side_share
FROM parsed_sides
GROUP BY 1, 2
