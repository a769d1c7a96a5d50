-- Distinct monthly values stored on refined rows.
SELECT DISTINCT ticker, ano_mes, media_fechamento_mes, maximo_mes, minimo_mes,
       volume_total_mes, qtd_pregoes_mes
FROM refined
