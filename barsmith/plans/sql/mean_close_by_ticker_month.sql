-- Monthly summary per ticker from the latest bars.
SELECT ticker, strftime(data_pregao, '%Y-%m') AS ano_mes,
       round(avg(close), 4) AS media_fechamento_mes, round(max(high), 4) AS maximo_mes,
       round(min(low), 4) AS minimo_mes, CAST(sum(volume) AS BIGINT) AS volume_total_mes,
       count(*) AS qtd_pregoes_mes
FROM latest
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY ALL
