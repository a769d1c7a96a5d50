-- First extraction in which a watchlist member moved by 5 percent or more on a day after it joined.
WITH moves AS (
  SELECT ticker, data_extracao, round((close - open) / open * 100, 4) AS change_pct,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS data_pregao
  FROM landed_bars WHERE open <> 0 AND NOT isnan(close) AND NOT isnan(open)
), members AS (
  SELECT list_id, replace(symbol, '.SA', '') AS ticker, CAST(min(added_at) AS DATE) AS joined FROM watchlist GROUP BY ALL
)
SELECT list_id, ticker, data_pregao, data_extracao AS first_alert_at, change_pct
FROM moves JOIN members USING (ticker) WHERE data_pregao > joined AND abs(change_pct) >= 5
QUALIFY row_number() OVER (PARTITION BY list_id, ticker, data_pregao
                           ORDER BY data_extracao, abs(change_pct) DESC, change_pct DESC) = 1
