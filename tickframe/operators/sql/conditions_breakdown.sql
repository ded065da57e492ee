-- Trades counted once per distinct condition code; no codes counts under NULL.
WITH c AS (
  SELECT symbol, volume, CASE WHEN conditions IS NULL OR len(conditions) = 0 THEN [NULL::VARCHAR]
                              ELSE list_distinct(conditions) END AS codes
  FROM trade_ticks
), u AS (
  SELECT symbol, volume, unnest(codes) AS code FROM c
)
SELECT symbol, code, count(*) AS trade_count, CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume
FROM u GROUP BY ALL
