-- Landed rows refinement drops, with the first failing check.
SELECT date, open, high, low, close, volume, ticker, data_extracao, data_particao, adj_close, reason
FROM (
  SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN close IS NULL OR isnan(close) THEN 'no_close' END AS reason
  FROM (SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
        FROM landed_bars) d
) r
WHERE reason IS NOT NULL
