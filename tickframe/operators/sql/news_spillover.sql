-- Price change of an article's own symbol and of each other symbol it names, averaged per pair.
WITH n AS (
  SELECT DISTINCT article_id, symbol, published_at, trim(u.name) AS other
  FROM (SELECT *, string_split(json_extract_string(TRY_CAST(raw_json AS JSON), '$.related'), ',') AS names FROM news_articles) a, unnest(a.names) u(name)
  WHERE trim(u.name) <> '' AND trim(u.name) <> symbol
), q AS (
  SELECT symbol, published_at FROM n UNION SELECT other, published_at FROM n
), j AS (
  SELECT q.symbol, q.published_at,
         sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < q.published_at) AS pre_v,
         sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp < q.published_at) AS pre_n,
         sum(CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= q.published_at) AS post_v,
         sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) FILTER (WHERE t.trade_timestamp >= q.published_at) AS post_n
  FROM q JOIN trade_ticks t ON t.symbol = q.symbol
   AND t.trade_timestamp >= q.published_at - INTERVAL 15 MINUTE AND t.trade_timestamp <= q.published_at + INTERVAL 60 MINUTE
  GROUP BY ALL
), x AS (
  SELECT *, (post_n * pre_v - pre_n * post_v) * 1000000 AS num, pre_n * post_v AS den FROM j
  WHERE pre_v <> 0 AND post_v <> 0 AND sign(pre_n) * sign(pre_v) > 0 AND sign(post_n) * sign(post_v) > 0
), c AS (
  SELECT symbol, published_at, CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS pct
  FROM x
)
SELECT n.symbol, n.other AS other_symbol, count(*) AS articles, count(*) FILTER (WHERE a.pct IS NOT NULL AND b.pct IS NOT NULL) AS measured,
       avg(a.pct) FILTER (WHERE b.pct IS NOT NULL) AS mean_change_pct, avg(b.pct) FILTER (WHERE a.pct IS NOT NULL) AS mean_other_change_pct,
       avg(CASE WHEN a.pct * b.pct > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE a.pct IS NOT NULL AND b.pct IS NOT NULL) AS same_direction
FROM n LEFT JOIN c a ON a.symbol = n.symbol AND a.published_at = n.published_at
LEFT JOIN c b ON b.symbol = n.other AND b.published_at = n.published_at
GROUP BY ALL
