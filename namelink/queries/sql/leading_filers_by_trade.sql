SELECT trade, row_number() OVER (PARTITION BY trade ORDER BY n_patents DESC, company_id)::INTEGER AS trade_rank,
    company_id, company_name, n_patents, n_patents / sum(n_patents) OVER (PARTITION BY trade) AS trade_share
FROM company_patent_portfolios JOIN name_fields ON name = company_name
WHERE trade != ''
QUALIFY trade_rank <= 10
