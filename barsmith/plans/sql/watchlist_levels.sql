-- Equal-weight index of each watchlist's daily returns, counting tickers after they joined.
SELECT list_id, data_pregao, members, mean_return_pct,
       100 * product(1 + mean_return_pct / 100) OVER (PARTITION BY list_id ORDER BY data_pregao) AS index_level
FROM (
  SELECT list_id, data_pregao, count(*) AS members, avg(change) * 100 AS mean_return_pct
  FROM (SELECT ticker, data_pregao,
               preco_fechamento / nullif(lag(preco_fechamento) OVER (PARTITION BY ticker ORDER BY data_pregao), 0) - 1 AS change
        FROM refined)
  JOIN (SELECT list_id, replace(symbol, '.SA', '') AS ticker, CAST(min(added_at) AS DATE) AS joined
        FROM watchlist GROUP BY ALL) USING (ticker)
  WHERE change IS NOT NULL AND data_pregao > joined
  GROUP BY ALL
)
