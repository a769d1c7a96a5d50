-- Feed rows of listed symbols in [2025-12-01, 2025-12-31).
SELECT q.* FROM feed_quotes q
WHERE q.date >= TIMESTAMP '2025-12-01 00:00:00' AND q.date < TIMESTAMP '2025-12-31 00:00:00'
  AND q.symbol IN (SELECT symbol FROM watchlist)
