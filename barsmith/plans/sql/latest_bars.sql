-- Latest extracted version of each (ticker, trading day) of landed_bars.
SELECT ticker, data_pregao, open, high, low, close, volume, data_extracao
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY ticker, data_pregao
           ORDER BY data_extracao DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM (
    SELECT *, CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS data_pregao
    FROM landed_bars
  ) d
  WHERE ticker IS NOT NULL AND data_pregao IS NOT NULL
) r
WHERE rn = 1
