-- Per ticker row counts by validation outcome and distinct valid trading days.
SELECT ticker, count(*) AS rows_total,
       count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
       count(*) FILTER (WHERE reason = 'bad_date') AS rows_bad_date,
       count(*) FILTER (WHERE reason = 'no_close') AS rows_no_close,
       count(*) FILTER (WHERE reason IS NULL AND (open IS NULL OR open = 0)) AS rows_no_change,
       count(DISTINCT day) FILTER (WHERE reason IS NULL) AS trading_days
FROM (
  SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN close IS NULL OR isnan(close) THEN 'no_close' END AS reason
  FROM (SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
        FROM landed_bars) d
) r
GROUP BY ticker
