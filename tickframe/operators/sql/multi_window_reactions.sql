-- Reaction statistics at 5, 15, 30 and 60 minute symmetric windows, one plain range join per width.
SELECT * FROM (
WITH j AS (
  SELECT a.article_id AS news_id, a.symbol, a.published_at,
         count(t.price) FILTER (WHERE t.trade_timestamp < a.published_at) AS pre_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_n,
         count(t.price) FILTER (WHERE t.trade_timestamp >= a.published_at) AS post_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_n
  FROM news_articles a
  LEFT JOIN trade_ticks t
    ON t.symbol = a.symbol
   AND t.trade_timestamp >= a.published_at - INTERVAL 5 MINUTE
   AND t.trade_timestamp <= a.published_at + INTERVAL 5 MINUTE
  GROUP BY a.article_id, a.symbol, a.published_at
), x AS (
  SELECT *,
         (post_n * pre_v - pre_n * post_v) * 1000000 AS pc_num, pre_n * post_v AS pc_den,
         (post_v - pre_v) * 1000000 AS vc_num
  FROM j
)
SELECT news_id, 5 AS window_minutes, symbol, published_at,
       pre_c AS pre_trade_count, CAST(CAST(pre_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pre_total_volume,
       CASE WHEN pre_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(pre_n) * sign(pre_v) * ((2 * abs(pre_n) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS pre_vwap,
       post_c AS post_trade_count, CAST(CAST(post_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS post_total_volume,
       CASE WHEN post_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(post_n) * sign(post_v) * ((2 * abs(post_n) + abs(post_v)) // (2 * abs(post_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS post_vwap,
       CASE WHEN pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
            THEN CAST(CAST(sign(pc_num) * sign(pc_den) * ((2 * abs(pc_num) + abs(pc_den)) // (2 * abs(pc_den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS price_change_pct
FROM x
)
UNION ALL
SELECT * FROM (
WITH j AS (
  SELECT a.article_id AS news_id, a.symbol, a.published_at,
         count(t.price) FILTER (WHERE t.trade_timestamp < a.published_at) AS pre_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_n,
         count(t.price) FILTER (WHERE t.trade_timestamp >= a.published_at) AS post_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_n
  FROM news_articles a
  LEFT JOIN trade_ticks t
    ON t.symbol = a.symbol
   AND t.trade_timestamp >= a.published_at - INTERVAL 15 MINUTE
   AND t.trade_timestamp <= a.published_at + INTERVAL 15 MINUTE
  GROUP BY a.article_id, a.symbol, a.published_at
), x AS (
  SELECT *,
         (post_n * pre_v - pre_n * post_v) * 1000000 AS pc_num, pre_n * post_v AS pc_den,
         (post_v - pre_v) * 1000000 AS vc_num
  FROM j
)
SELECT news_id, 15 AS window_minutes, symbol, published_at,
       pre_c AS pre_trade_count, CAST(CAST(pre_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pre_total_volume,
       CASE WHEN pre_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(pre_n) * sign(pre_v) * ((2 * abs(pre_n) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS pre_vwap,
       post_c AS post_trade_count, CAST(CAST(post_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS post_total_volume,
       CASE WHEN post_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(post_n) * sign(post_v) * ((2 * abs(post_n) + abs(post_v)) // (2 * abs(post_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS post_vwap,
       CASE WHEN pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
            THEN CAST(CAST(sign(pc_num) * sign(pc_den) * ((2 * abs(pc_num) + abs(pc_den)) // (2 * abs(pc_den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS price_change_pct
FROM x
)
UNION ALL
SELECT * FROM (
WITH j AS (
  SELECT a.article_id AS news_id, a.symbol, a.published_at,
         count(t.price) FILTER (WHERE t.trade_timestamp < a.published_at) AS pre_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_n,
         count(t.price) FILTER (WHERE t.trade_timestamp >= a.published_at) AS post_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_n
  FROM news_articles a
  LEFT JOIN trade_ticks t
    ON t.symbol = a.symbol
   AND t.trade_timestamp >= a.published_at - INTERVAL 30 MINUTE
   AND t.trade_timestamp <= a.published_at + INTERVAL 30 MINUTE
  GROUP BY a.article_id, a.symbol, a.published_at
), x AS (
  SELECT *,
         (post_n * pre_v - pre_n * post_v) * 1000000 AS pc_num, pre_n * post_v AS pc_den,
         (post_v - pre_v) * 1000000 AS vc_num
  FROM j
)
SELECT news_id, 30 AS window_minutes, symbol, published_at,
       pre_c AS pre_trade_count, CAST(CAST(pre_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pre_total_volume,
       CASE WHEN pre_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(pre_n) * sign(pre_v) * ((2 * abs(pre_n) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS pre_vwap,
       post_c AS post_trade_count, CAST(CAST(post_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS post_total_volume,
       CASE WHEN post_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(post_n) * sign(post_v) * ((2 * abs(post_n) + abs(post_v)) // (2 * abs(post_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS post_vwap,
       CASE WHEN pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
            THEN CAST(CAST(sign(pc_num) * sign(pc_den) * ((2 * abs(pc_num) + abs(pc_den)) // (2 * abs(pc_den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS price_change_pct
FROM x
)
UNION ALL
SELECT * FROM (
WITH j AS (
  SELECT a.article_id AS news_id, a.symbol, a.published_at,
         count(t.price) FILTER (WHERE t.trade_timestamp < a.published_at) AS pre_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_n,
         count(t.price) FILTER (WHERE t.trade_timestamp >= a.published_at) AS post_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_n
  FROM news_articles a
  LEFT JOIN trade_ticks t
    ON t.symbol = a.symbol
   AND t.trade_timestamp >= a.published_at - INTERVAL 60 MINUTE
   AND t.trade_timestamp <= a.published_at + INTERVAL 60 MINUTE
  GROUP BY a.article_id, a.symbol, a.published_at
), x AS (
  SELECT *,
         (post_n * pre_v - pre_n * post_v) * 1000000 AS pc_num, pre_n * post_v AS pc_den,
         (post_v - pre_v) * 1000000 AS vc_num
  FROM j
)
SELECT news_id, 60 AS window_minutes, symbol, published_at,
       pre_c AS pre_trade_count, CAST(CAST(pre_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pre_total_volume,
       CASE WHEN pre_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(pre_n) * sign(pre_v) * ((2 * abs(pre_n) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS pre_vwap,
       post_c AS post_trade_count, CAST(CAST(post_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS post_total_volume,
       CASE WHEN post_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(post_n) * sign(post_v) * ((2 * abs(post_n) + abs(post_v)) // (2 * abs(post_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS post_vwap,
       CASE WHEN pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
            THEN CAST(CAST(sign(pc_num) * sign(pc_den) * ((2 * abs(pc_num) + abs(pc_den)) // (2 * abs(pc_den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS price_change_pct
FROM x
)
