-- Versions of each ticker-day over landed and revised bars, with the times they were the latest known.
SELECT ticker, data_pregao, row_number() OVER w AS version, open, high, low, close, volume,
       data_extracao AS valid_from, lead(data_extracao) OVER w AS valid_to
FROM (
  SELECT *, row_number() OVER b AS nth, lag(open) OVER b AS open_before, lag(high) OVER b AS high_before,
         lag(low) OVER b AS low_before, lag(close) OVER b AS close_before, lag(volume) OVER b AS volume_before
  FROM (
    SELECT * FROM (SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS data_pregao
    FROM (SELECT * FROM landed_bars UNION ALL BY NAME SELECT * FROM revised_bars))
    WHERE ticker IS NOT NULL AND data_pregao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, data_pregao, data_extracao
                             ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                                      low DESC NULLS LAST, open DESC NULLS LAST) = 1
  )
  WINDOW b AS (PARTITION BY ticker, data_pregao ORDER BY data_extracao)
)
WHERE nth = 1 OR open IS DISTINCT FROM open_before OR high IS DISTINCT FROM high_before
   OR low IS DISTINCT FROM low_before OR close IS DISTINCT FROM close_before OR volume IS DISTINCT FROM volume_before
WINDOW w AS (PARTITION BY ticker, data_pregao ORDER BY data_extracao)
