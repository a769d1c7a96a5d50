-- Total volume per ticker in millions.
SELECT ticker, sum(volume_negociado) / 1000000.0 AS volume_millions FROM refined GROUP BY ticker
