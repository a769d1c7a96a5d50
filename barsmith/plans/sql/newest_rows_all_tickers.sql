-- Thirty newest refined rows across tickers.
SELECT ticker, data_pregao, preco_fechamento, preco_abertura, preco_maximo, preco_minimo,
       variacao_diaria_pct, media_movel_5d, volume_negociado
FROM refined ORDER BY data_pregao DESC, ticker ASC LIMIT 30
