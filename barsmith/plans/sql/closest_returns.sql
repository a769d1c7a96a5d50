-- The ten tickers whose daily returns correlate most with each ticker's.
WITH moves AS (
  SELECT * FROM (SELECT ticker, data_pregao, preco_fechamento / nullif(lag(preco_fechamento) OVER (
                   PARTITION BY ticker ORDER BY data_pregao), 0) - 1 AS change FROM refined)
  WHERE change IS NOT NULL
), pairs AS (
  SELECT a.ticker, b.ticker AS similar_ticker, corr(a.change, b.change) AS correlation, count(*) AS shared_returns
  FROM moves a JOIN moves b ON a.data_pregao = b.data_pregao AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT ticker, similar_ticker, CAST(row_number() OVER (
         PARTITION BY ticker ORDER BY correlation DESC, similar_ticker) AS INTEGER) AS rank, correlation, shared_returns
FROM pairs QUALIFY rank <= 10
