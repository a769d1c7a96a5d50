-- Trading dates inside each ticker's first-to-last span on which it has no bar.
SELECT s.ticker, d.data_pregao
FROM (SELECT ticker, min(data_pregao) AS first_date, max(data_pregao) AS last_date
      FROM refined GROUP BY ticker) s
JOIN (SELECT DISTINCT data_pregao FROM refined) d
  ON d.data_pregao > s.first_date AND d.data_pregao < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM refined r WHERE r.ticker = s.ticker AND r.data_pregao = d.data_pregao)
