-- Display measures per refined row.
SELECT ticker, data_pregao,
       CASE WHEN variacao_diaria_pct IS NULL OR isnan(variacao_diaria_pct) THEN NULL
            WHEN variacao_diaria_pct >= 0 THEN 'up' ELSE 'down' END AS direction,
       abs(variacao_diaria_pct) AS abs_change_pct,
       round(preco_fechamento, 2) AS close_2dp, round(preco_abertura, 2) AS open_2dp,
       round(preco_maximo, 2) AS high_2dp, round(preco_minimo, 2) AS low_2dp,
       round(media_movel_5d, 4) AS moving_avg_4dp,
       (volume_negociado + 5000) // 10000 / 100.0 AS volume_millions
FROM refined
