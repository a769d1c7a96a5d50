-- Every landed and revised row, matched by name.
SELECT date, open, high, low, close, volume, ticker, data_extracao, data_particao, adj_close,
       CAST(NULL AS DOUBLE) AS dividends FROM landed_bars
UNION ALL
SELECT date, open, high, low, close, volume, ticker, data_extracao, data_particao, adj_close,
       dividends FROM revised_bars
