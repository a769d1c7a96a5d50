-- Refined rows of the index fund.
SELECT * FROM refined WHERE ticker = 'QZIX11'
