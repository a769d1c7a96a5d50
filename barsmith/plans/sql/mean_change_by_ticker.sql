-- Unrounded mean intraday change per ticker.
SELECT ticker, avg(variacao_diaria_pct) AS mean_variation FROM refined GROUP BY ticker
