-- Stored reaction rows that differ from a recomputation with their own window sizes.
WITH h AS (
  SELECT row_number() OVER () AS rid, * FROM reaction_history
), f AS (
WITH j AS (
  SELECT a.rid, a.article_id AS news_id, a.symbol, a.published_at, a.pre_m, a.post_m,
         count(t.price) FILTER (WHERE t.trade_timestamp < a.published_at) AS pre_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < a.published_at), 0) AS pre_n,
         count(t.price) FILTER (WHERE t.trade_timestamp >= a.published_at) AS post_c,
         coalesce(sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_v,
         coalesce(sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= a.published_at), 0) AS post_n
  FROM (SELECT row_number() OVER () AS rid, news_id AS article_id, symbol, published_at, pre_window_minutes AS pre_m,
               post_window_minutes AS post_m FROM reaction_history) a
  LEFT JOIN trade_ticks t
    ON t.symbol = a.symbol
   AND ((t.trade_timestamp >= a.published_at - a.pre_m * INTERVAL 1 MINUTE AND t.trade_timestamp < a.published_at)
        OR (t.trade_timestamp >= a.published_at AND t.trade_timestamp <= a.published_at + a.post_m * INTERVAL 1 MINUTE))
  GROUP BY a.rid, a.article_id, a.symbol, a.published_at, a.pre_m, a.post_m
), x AS (
  SELECT *,
         (post_n * pre_v - pre_n * post_v) * 1000000 AS pc_num, pre_n * post_v AS pc_den,
         (post_v - pre_v) * 1000000 AS vc_num
  FROM j
)
SELECT rid, news_id, symbol, published_at,
       pre_c AS pre_trade_count, CAST(CAST(pre_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pre_total_volume,
       CASE WHEN pre_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(pre_n) * sign(pre_v) * ((2 * abs(pre_n) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS pre_vwap,
       post_c AS post_trade_count, CAST(CAST(post_v AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS post_total_volume,
       CASE WHEN post_v = 0 THEN CAST(0 AS DECIMAL(12,4))
            ELSE CAST(CAST(sign(post_n) * sign(post_v) * ((2 * abs(post_n) + abs(post_v)) // (2 * abs(post_v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS post_vwap,
       CASE WHEN pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
            THEN CAST(CAST(sign(pc_num) * sign(pc_den) * ((2 * abs(pc_num) + abs(pc_den)) // (2 * abs(pc_den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS price_change_pct,
       CASE WHEN pre_v > 0 AND post_v <> 0
            THEN CAST(CAST(sign(vc_num) * sign(pre_v) * ((2 * abs(vc_num) + abs(pre_v)) // (2 * abs(pre_v))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS volume_change_pct
FROM x
)
SELECT h.news_id, h.created_at, h.post_trade_count AS stored_post_trade_count, f.post_trade_count AS fresh_post_trade_count,
       h.price_change_pct AS stored_price_change_pct, f.price_change_pct AS fresh_price_change_pct
FROM h JOIN f ON f.rid = h.rid
WHERE h.pre_trade_count IS DISTINCT FROM f.pre_trade_count OR h.pre_total_volume IS DISTINCT FROM f.pre_total_volume
   OR h.pre_vwap IS DISTINCT FROM f.pre_vwap OR h.post_trade_count IS DISTINCT FROM f.post_trade_count
   OR h.post_total_volume IS DISTINCT FROM f.post_total_volume OR h.post_vwap IS DISTINCT FROM f.post_vwap
   OR h.price_change_pct IS DISTINCT FROM f.price_change_pct OR h.volume_change_pct IS DISTINCT FROM f.volume_change_pct
