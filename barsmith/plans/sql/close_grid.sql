-- Close of every ticker on every trading date, NULL in gaps.
SELECT d.data_pregao, t.ticker, r.preco_fechamento
FROM (SELECT DISTINCT data_pregao FROM refined) d
CROSS JOIN (SELECT DISTINCT ticker FROM refined) t
LEFT JOIN refined r ON r.data_pregao = d.data_pregao AND r.ticker = t.ticker
