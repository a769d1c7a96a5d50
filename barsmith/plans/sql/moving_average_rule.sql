-- Returns of holding a ticker only after closes above its full moving average.
WITH days AS (
  SELECT ticker, data_pregao, preco_fechamento / nullif(lag(preco_fechamento) OVER d, 0) - 1 AS change,
         row_number() OVER d >= 5 AND preco_fechamento > media_movel_5d AND lead(ticker) OVER d IS NOT NULL AS buy
  FROM refined WINDOW d AS (PARTITION BY ticker ORDER BY data_pregao)
), steps AS (
  SELECT *, coalesce(lag(buy) OVER (PARTITION BY ticker ORDER BY data_pregao), false) AS held FROM days
)
SELECT ticker, count(change) FILTER (held) AS sessions_held, count(*) FILTER (buy AND NOT held) AS trades,
       coalesce((product(1 + change) FILTER (held AND change IS NOT NULL) - 1) * 100, 0) AS strategy_return_pct,
       coalesce((product(1 + change) FILTER (change IS NOT NULL) - 1) * 100, 0) AS hold_return_pct
FROM steps GROUP BY ticker
