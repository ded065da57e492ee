-- Volume in the hour after each article against the same hour on every other trading day, window by window.
WITH days AS (
  SELECT DISTINCT symbol, CAST(timezone('UTC', trade_timestamp) AS DATE) AS d FROM trade_ticks
  WHERE CAST(timezone('UTC', trade_timestamp) AS TIME) >= TIME '14:30:00' AND CAST(timezone('UTC', trade_timestamp) AS TIME) < TIME '21:00:00'
), w AS (
  SELECT a.article_id, a.symbol, a.published_at, o.d = own.d AS is_own, a.published_at + to_days(CAST(o.d - own.d AS INTEGER)) AS start
  FROM news_articles a
  JOIN days own ON own.symbol = a.symbol AND own.d = CAST(timezone('UTC', a.published_at) AS DATE)
  JOIN days o ON o.symbol = a.symbol
), v AS (
  SELECT w.article_id, w.symbol, w.published_at, w.is_own, w.start, coalesce(sum(t.volume), 0) AS vol
  FROM w LEFT JOIN trade_ticks t ON t.symbol = w.symbol AND t.trade_timestamp >= w.start AND t.trade_timestamp <= w.start + INTERVAL 60 MINUTE
  GROUP BY ALL
), s AS (
  SELECT article_id, symbol, published_at, sum(vol) FILTER (WHERE is_own) AS post, count(*) FILTER (WHERE NOT is_own) AS n,
         CAST(sum(vol) FILTER (WHERE NOT is_own) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT is_own), 0) AS usual
  FROM v GROUP BY ALL
)
SELECT article_id AS news_id, symbol, published_at, CAST(post AS DECIMAL(18,4)) AS post_volume, n AS baseline_days, usual AS usual_volume,
       CASE WHEN usual > 0 THEN CAST(post AS DOUBLE) / usual END AS volume_ratio
FROM s
