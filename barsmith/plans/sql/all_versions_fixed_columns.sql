-- Every valid landed copy with the refined columns that do not depend on the
-- order of copies within a day (all but the moving average).
SELECT ticker, data_pregao, preco_abertura, preco_fechamento, preco_maximo, preco_minimo,
       volume_negociado,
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
  SELECT ticker, day AS data_pregao, open AS preco_abertura, close AS preco_fechamento,
         high AS preco_maximo, low AS preco_minimo, volume AS volume_negociado,
         strftime(day, '%Y-%m') AS ano_mes, data_extracao
  FROM (SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
        FROM landed_bars) d
  WHERE ticker IS NOT NULL AND day IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
) b
WINDOW m AS (PARTITION BY ticker, ano_mes)
