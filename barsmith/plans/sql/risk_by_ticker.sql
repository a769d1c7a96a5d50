-- Volatility, deepest fall from a peak and beta to the index fund, per ticker.
WITH moves AS (
  SELECT ticker, data_pregao, preco_fechamento AS close,
         preco_fechamento / nullif(lag(preco_fechamento) OVER d, 0) - 1 AS change,
         max(preco_fechamento) OVER (d ROWS UNBOUNDED PRECEDING) AS peak
  FROM refined WINDOW d AS (PARTITION BY ticker ORDER BY data_pregao)
), market AS (SELECT data_pregao, change AS market FROM moves WHERE ticker = 'QZIX11' AND change IS NOT NULL)
SELECT ticker, count(change) AS returns, stddev_samp(change) * sqrt(252) * 100 AS volatility_pct,
       coalesce(max((peak - close) / peak * 100) FILTER (peak > 0), 0) AS max_drawdown_pct,
       CASE WHEN count(change + market) > 1 AND var_pop(market) FILTER (change IS NOT NULL) > 0
            THEN regr_slope(change, market) END AS beta
FROM moves LEFT JOIN market USING (data_pregao)
GROUP BY ticker
