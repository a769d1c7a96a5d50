-- Ticker-days landed more than once, with copies and distinct versions.
SELECT ticker, day AS data_pregao, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(data_extracao) AS first_extraction, max(data_extracao) AS last_extraction
FROM (SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
      FROM landed_bars) d
WHERE ticker IS NOT NULL AND day IS NOT NULL
GROUP BY ticker, day
HAVING count(*) > 1
