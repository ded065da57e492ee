-- Every trade within 15 minutes before to 60 minutes after each article, same symbol.
SELECT a.article_id AS news_id, t.trade_timestamp, t.price, t.volume, t.symbol,
       CASE WHEN t.trade_timestamp < a.published_at THEN 'pre' ELSE 'post' END AS side,
       (epoch_us(t.trade_timestamp) - epoch_us(a.published_at)) // 1000 AS offset_ms
FROM news_articles a JOIN trade_ticks t
  ON t.symbol = a.symbol
 AND t.trade_timestamp >= a.published_at - INTERVAL 15 MINUTE
 AND t.trade_timestamp <= a.published_at + INTERVAL 60 MINUTE
