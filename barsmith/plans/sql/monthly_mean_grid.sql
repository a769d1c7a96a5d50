-- Stored monthly mean of every ticker in every month, NULL in gaps.
SELECT m.ano_mes, t.ticker, v.media_fechamento_mes
FROM (SELECT DISTINCT ano_mes FROM refined) m
CROSS JOIN (SELECT DISTINCT ticker FROM refined) t
LEFT JOIN (SELECT ticker, ano_mes, max(media_fechamento_mes) AS media_fechamento_mes
           FROM refined GROUP BY ALL) v ON v.ano_mes = m.ano_mes AND v.ticker = t.ticker
