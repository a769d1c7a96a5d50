-- Daily range of every ticker on the 20 newest dates.
SELECT d.data_pregao, t.ticker, strftime(d.data_pregao, '%m-%d') AS label, r.amplitude_diaria
FROM (SELECT DISTINCT data_pregao FROM refined ORDER BY data_pregao DESC LIMIT 20) d
CROSS JOIN (SELECT DISTINCT ticker FROM refined) t
LEFT JOIN refined r ON r.data_pregao = d.data_pregao AND r.ticker = t.ticker
