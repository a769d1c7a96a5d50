-- Refined history per watchlist symbol.
SELECT w.list_id, w.symbol, w.ticker, CAST(coalesce(h.sessions, 0) AS BIGINT) AS sessions,
       h.first_date, h.last_date
FROM (SELECT DISTINCT list_id, symbol, replace(symbol, '.SA', '') AS ticker FROM watchlist) w
LEFT JOIN (SELECT ticker, count(*) AS sessions, min(data_pregao) AS first_date,
                  max(data_pregao) AS last_date FROM refined GROUP BY ticker) h
  ON h.ticker = w.ticker
