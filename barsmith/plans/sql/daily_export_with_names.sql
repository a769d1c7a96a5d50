-- Daily view rows with company name and sector.
SELECT r.ticker, r.data_pregao, r.preco_fechamento, r.preco_abertura, r.preco_maximo,
       r.preco_minimo, r.volume_negociado, r.media_movel_5d, r.variacao_diaria_pct,
       r.amplitude_diaria, r.ano_mes, r.media_fechamento_mes, r.volume_total_mes,
       c.company_name, c.sector
FROM refined r LEFT JOIN companies c ON c.ticker = r.ticker
