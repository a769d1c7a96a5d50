-- Headline indicators of the index fund.
SELECT ticker, max(data_pregao) AS last_date,
       arg_max(preco_fechamento, data_pregao) AS last_close,
       round(arg_max(media_movel_5d, data_pregao), 4) AS last_moving_avg,
       round(max(preco_maximo), 2) AS max_high, round(min(preco_minimo), 2) AS min_low,
       round(avg(volume_negociado) / 1000000.0, 1) AS avg_volume_millions,
       round(avg(variacao_diaria_pct), 4) AS avg_change_pct
FROM refined WHERE ticker = 'QZIX11' GROUP BY ticker
