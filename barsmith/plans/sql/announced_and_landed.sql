-- Raw partitions that were announced, landed or both.
WITH landed AS (
  SELECT data_particao, ticker, count(*) AS landed_rows, max(data_extracao) AS last_extraction
  FROM landed_bars WHERE data_particao IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
), bodies AS (
  SELECT received_at, unnest(CAST(json_extract(body, '$.Records[*]') AS JSON[])) AS record
  FROM arrivals WHERE json_valid(body)
), keys AS (
  SELECT received_at, url_decode(record ->> '$.s3.object.key') AS key FROM bodies
  WHERE record ->> '$.s3.bucket.name' IS NOT NULL AND starts_with(record ->> '$.s3.object.key', 'raw/')
), announced AS (
  SELECT regexp_extract(key, '^raw/data_particao=([^/]+)/', 1) AS data_particao,
         regexp_extract(key, '/ticker=([^/]+)/[^/]+$', 1) AS ticker, count(*) AS files, max(received_at) AS last_seen
  FROM keys WHERE regexp_matches(key, '^raw/data_particao=[0-9]{4}-[0-9]{2}-[0-9]{2}/ticker=[^/]+/[^/]+$') GROUP BY ALL
)
SELECT data_particao, ticker,
       CASE WHEN landed_rows IS NULL THEN 'missing' WHEN files IS NULL THEN 'unannounced' ELSE 'matched' END AS status,
       coalesce(files, 0) AS files, last_seen, coalesce(landed_rows, 0) AS landed_rows, last_extraction
FROM announced FULL JOIN landed USING (data_particao, ticker)
