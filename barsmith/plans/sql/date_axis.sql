-- Distinct trading dates.
SELECT DISTINCT data_pregao FROM refined
