-- Per-ticker summary with the company name.
SELECT s.ticker, c.company_name, s.media_variacao, s.maior_preco, s.menor_preco
FROM (SELECT ticker, round(avg(variacao_diaria_pct), 4) AS media_variacao,
             round(max(preco_maximo), 2) AS maior_preco, round(min(preco_minimo), 2) AS menor_preco
      FROM refined GROUP BY ticker) s
LEFT JOIN companies c ON c.ticker = s.ticker
