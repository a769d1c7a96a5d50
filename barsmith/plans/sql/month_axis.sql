-- Distinct months.
SELECT DISTINCT ano_mes FROM refined
