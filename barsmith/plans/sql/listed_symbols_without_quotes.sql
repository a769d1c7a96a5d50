-- Listed symbols with no feed row in [2025-12-01, 2025-12-31).
SELECT DISTINCT symbol FROM watchlist
WHERE symbol NOT IN (SELECT symbol FROM feed_quotes
                     WHERE date >= TIMESTAMP '2025-12-01 00:00:00'
                       AND date < TIMESTAMP '2025-12-31 00:00:00')
