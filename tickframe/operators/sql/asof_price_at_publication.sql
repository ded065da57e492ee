-- Last trade at or before publication and first trade after it, by correlated ordering.
WITH prev AS (
  SELECT a.article_id, arg_max(t.trade_timestamp, (t.trade_timestamp, t.price, t.volume)) AS prev_trade_time,
         arg_max(t.price, (t.trade_timestamp, t.price, t.volume)) AS prev_price
  FROM news_articles a JOIN trade_ticks t ON t.symbol = a.symbol AND t.trade_timestamp <= a.published_at
  GROUP BY a.article_id
), nxt AS (
  SELECT a.article_id, arg_min(t.trade_timestamp, (t.trade_timestamp, t.price, t.volume)) AS next_trade_time,
         arg_min(t.price, (t.trade_timestamp, t.price, t.volume)) AS next_price
  FROM news_articles a JOIN trade_ticks t ON t.symbol = a.symbol AND t.trade_timestamp > a.published_at
  GROUP BY a.article_id
)
SELECT a.article_id AS news_id, a.symbol, a.published_at, prev.prev_trade_time, prev.prev_price,
       nxt.next_trade_time, nxt.next_price
FROM news_articles a LEFT JOIN prev USING (article_id) LEFT JOIN nxt USING (article_id)
