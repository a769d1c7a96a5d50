-- Close and 5-row moving average per ticker.
SELECT ticker, data_pregao, preco_fechamento, media_movel_5d FROM refined
