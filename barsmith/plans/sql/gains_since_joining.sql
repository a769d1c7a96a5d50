-- Each watchlist member's close when it joined its list, and its gain since.
WITH members AS (
  SELECT list_id, replace(symbol, '.SA', '') AS ticker, min(added_at) AS joined_at FROM watchlist GROUP BY ALL
), placed AS (
  SELECT list_id, ticker, joined_at, max(data_pregao) FILTER (data_pregao <= CAST(joined_at AS DATE)) AS entry_date,
         max(data_pregao) AS last_date
  FROM members LEFT JOIN refined USING (ticker) GROUP BY ALL
)
SELECT p.list_id, p.ticker, p.joined_at, p.entry_date, e.preco_fechamento AS entry_close, p.last_date,
       l.preco_fechamento AS last_close, (l.preco_fechamento - e.preco_fechamento) / nullif(e.preco_fechamento, 0) * 100 AS gain_pct
FROM placed p
LEFT JOIN refined e ON e.ticker = p.ticker AND e.data_pregao = p.entry_date
LEFT JOIN refined l ON l.ticker = p.ticker AND l.data_pregao = p.last_date
