-- First-to-last close performance per ticker.
SELECT ticker, first_date, last_date, last_close, performance_pct,
       CASE WHEN performance_pct IS NULL THEN NULL WHEN performance_pct >= 0 THEN 'up' ELSE 'down' END AS direction
FROM (
  SELECT ticker, min(data_pregao) AS first_date, max(data_pregao) AS last_date,
         arg_max(preco_fechamento, data_pregao) AS last_close,
         CASE WHEN arg_min(preco_fechamento, data_pregao) <> 0
              THEN round((arg_max(preco_fechamento, data_pregao) - arg_min(preco_fechamento, data_pregao))
                         / arg_min(preco_fechamento, data_pregao) * 100, 2) END AS performance_pct
  FROM refined GROUP BY ticker
) p
