-- Features and label of every article, each worked out from the trades and articles known at the time.
WITH n AS (
  SELECT article_id, symbol, ingested_at AS k FROM news_articles WHERE ingested_at IS NOT NULL
), t AS (
  SELECT symbol, price, volume, trade_timestamp, greatest(trade_timestamp, ingested_at) AS k FROM trade_ticks WHERE ingested_at IS NOT NULL
), p AS (
  SELECT n.article_id, s.shift, arg_max(t.price, (t.trade_timestamp, t.price, t.volume)) AS price
  FROM n CROSS JOIN (VALUES (-60), (0), (60)) s(shift) JOIN t ON t.symbol = n.symbol AND t.k <= n.k + s.shift * INTERVAL 1 MINUTE
  GROUP BY ALL
), v AS (
  SELECT n.article_id, sum(t.volume) AS volume
  FROM n JOIN t ON t.symbol = n.symbol AND t.k <= n.k AND t.trade_timestamp > n.k - INTERVAL 60 MINUTE GROUP BY ALL
), e AS (
  SELECT n.*, last.price AS last_price, CASE WHEN past.price > 0 THEN last.price::DOUBLE / past.price::DOUBLE - 1 END AS past_return,
    future.price::DOUBLE / last.price::DOUBLE - 1 AS future_return
  FROM n JOIN p last ON last.article_id = n.article_id AND last.shift = 0 AND last.price > 0
  LEFT JOIN p past ON past.article_id = n.article_id AND past.shift = -60
  LEFT JOIN p future ON future.article_id = n.article_id AND future.shift = 60
)
SELECT e.article_id, e.symbol, e.k AS known_at, e.last_price, e.past_return, CAST(coalesce(v.volume, 0) AS DECIMAL(18,4)) AS past_volume,
  (SELECT count(*) FROM n WHERE n.symbol = e.symbol AND n.article_id <> e.article_id AND n.k > e.k - INTERVAL 24 HOUR AND n.k <= e.k) AS past_news,
  (SELECT avg(o.future_return) FROM e o WHERE o.symbol = e.symbol AND o.article_id <> e.article_id AND o.k + INTERVAL 60 MINUTE <= e.k) AS past_reaction,
  e.future_return
FROM e LEFT JOIN v USING (article_id)
