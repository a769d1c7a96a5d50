-- Landed rows that no faulty feed run extracted.
SELECT * FROM landed_bars WHERE NOT (data_extracao >= '2025-11-01 00:00:00' AND data_extracao < '2025-12-01 00:00:00')
