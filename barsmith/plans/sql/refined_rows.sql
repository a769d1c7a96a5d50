-- Refined bars: moving average, intraday change, range and monthly summary per ticker.
SELECT ticker, data_pregao, preco_abertura, preco_fechamento, preco_maximo, preco_minimo,
       volume_negociado,
       round(avg(preco_fechamento) OVER (PARTITION BY ticker ORDER BY data_pregao
                                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 4) AS media_movel_5d,
       CASE WHEN preco_abertura <> 0
            THEN round((preco_fechamento - preco_abertura) / preco_abertura * 100, 4) END AS variacao_diaria_pct,
       round(preco_maximo - preco_minimo, 4) AS amplitude_diaria,
       ano_mes,
       round(avg(preco_fechamento) OVER m, 4) AS media_fechamento_mes,
       round(max(preco_maximo) OVER m, 4) AS maximo_mes,
       round(min(preco_minimo) OVER m, 4) AS minimo_mes,
       CAST(sum(volume_negociado) OVER m AS BIGINT) AS volume_total_mes,
       CAST(count(*) OVER m AS BIGINT) AS qtd_pregoes_mes,
       strftime(data_pregao, '%Y-%m-%d') AS data_particao,
       data_extracao
FROM (
  SELECT ticker, data_pregao, open AS preco_abertura, close AS preco_fechamento,
         high AS preco_maximo, low AS preco_minimo, volume AS volume_negociado,
         strftime(data_pregao, '%Y-%m') AS ano_mes, data_extracao
  FROM latest
  WHERE close IS NOT NULL AND NOT isnan(close)
) b
WINDOW m AS (PARTITION BY ticker, ano_mes)
