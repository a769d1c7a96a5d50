-- Mean intraday change, highest and lowest price per ticker.
SELECT ticker, round(avg(variacao_diaria_pct), 4) AS media_variacao,
       round(max(preco_maximo), 2) AS maior_preco, round(min(preco_minimo), 2) AS menor_preco
FROM refined GROUP BY ticker
