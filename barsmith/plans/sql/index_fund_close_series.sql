-- Close and moving average of the index fund by date.
SELECT data_pregao, preco_fechamento, media_movel_5d FROM refined WHERE ticker = 'QZIX11'
