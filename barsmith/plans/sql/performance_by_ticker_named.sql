-- Performance cards with company names.
SELECT p.ticker, c.company_name, p.last_close, p.performance_pct,
       abs(p.performance_pct) AS abs_performance_pct,
       CASE WHEN p.performance_pct IS NULL THEN NULL WHEN p.performance_pct >= 0 THEN 'up' ELSE 'down' END AS direction
FROM (
  SELECT ticker, arg_max(preco_fechamento, data_pregao) AS last_close,
         CASE WHEN arg_min(preco_fechamento, data_pregao) <> 0
              THEN round((arg_max(preco_fechamento, data_pregao) - arg_min(preco_fechamento, data_pregao))
                         / arg_min(preco_fechamento, data_pregao) * 100, 2) END AS performance_pct
  FROM refined GROUP BY ticker
) p LEFT JOIN companies c ON c.ticker = p.ticker
