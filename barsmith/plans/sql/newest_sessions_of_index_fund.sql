-- Newest ten sessions of the index fund.
SELECT ticker, data_pregao, preco_fechamento, media_movel_5d
FROM refined WHERE ticker = 'QZIX11' ORDER BY data_pregao DESC LIMIT 10
