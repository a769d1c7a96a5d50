-- Refined bars on prices adjusted for splits and dividends.
WITH landed AS (
  SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS data_pregao
  FROM landed_bars WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
), own AS (
  SELECT r.ticker, r.data_pregao, max(l.adj_close) AS adjusted
  FROM refined r JOIN landed l ON l.ticker = r.ticker AND l.data_pregao = r.data_pregao
    AND l.open IS NOT DISTINCT FROM r.preco_abertura AND l.high IS NOT DISTINCT FROM r.preco_maximo
    AND l.low IS NOT DISTINCT FROM r.preco_minimo AND l.close = r.preco_fechamento
    AND l.volume IS NOT DISTINCT FROM r.volume_negociado AND l.data_extracao = r.data_extracao
  GROUP BY ALL
), factors AS (
  SELECT r.*, adjusted, coalesce(first_value(adjusted / nullif(preco_fechamento, 0) IGNORE NULLS) OVER (
           PARTITION BY ticker ORDER BY data_pregao ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1) AS fator_ajuste
  FROM refined r LEFT JOIN own USING (ticker, data_pregao)
), prices AS (
  SELECT * REPLACE (preco_abertura * fator_ajuste AS preco_abertura, preco_maximo * fator_ajuste AS preco_maximo,
                    preco_minimo * fator_ajuste AS preco_minimo,
                    coalesce(adjusted, preco_fechamento * fator_ajuste) AS preco_fechamento) FROM factors
)
SELECT * EXCLUDE (adjusted, fator_ajuste) REPLACE (
         round(avg(preco_fechamento) OVER (PARTITION BY ticker ORDER BY data_pregao
                                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 4) AS media_movel_5d,
         round(preco_maximo - preco_minimo, 4) AS amplitude_diaria,
         round(avg(preco_fechamento) OVER m, 4) AS media_fechamento_mes,
         round(max(preco_maximo) OVER m, 4) AS maximo_mes,
         round(min(preco_minimo) OVER m, 4) AS minimo_mes),
       fator_ajuste
FROM prices WINDOW m AS (PARTITION BY ticker, ano_mes)
