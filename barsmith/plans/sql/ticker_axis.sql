-- Distinct tickers.
SELECT DISTINCT ticker FROM refined
