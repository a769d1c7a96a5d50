-- Refined rows per (day, ticker) partition.
SELECT data_particao, ticker, count(*) AS rows FROM refined GROUP BY ALL
