-- The 13 daily view columns.
SELECT ticker, data_pregao, preco_fechamento, preco_abertura, preco_maximo, preco_minimo,
       volume_negociado, media_movel_5d, variacao_diaria_pct, amplitude_diaria, ano_mes,
       media_fechamento_mes, volume_total_mes
FROM refined
