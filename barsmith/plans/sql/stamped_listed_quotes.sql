-- The look-back fetch of listed symbols as stamped raw bars.
SELECT strftime(q.date, '%Y-%m-%d %H:%M:%S') AS date, open, high, low, close, adj_close, volume,
       replace(symbol, '.SA', '') AS ticker, '2026-01-01 22:00:00' AS data_extracao,
       strftime(q.date, '%Y-%m-%d') AS data_particao
FROM feed_quotes q
WHERE q.date >= TIMESTAMP '2025-12-01 00:00:00' AND q.date < TIMESTAMP '2025-12-31 00:00:00'
  AND q.symbol IN (SELECT symbol FROM watchlist)
