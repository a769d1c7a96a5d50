-- First and last trading date.
SELECT min(data_pregao) AS first_date, max(data_pregao) AS last_date FROM refined
