-- Price at 1, 5, 15, 30 and 60 minutes after publication against the last price at publication.
WITH pts AS (
  SELECT a.article_id, a.symbol, a.published_at, o.m AS offset_minutes
  FROM news_articles a, (VALUES (0), (1), (5), (15), (30), (60)) o(m)
), px AS (
  SELECT p.article_id, p.offset_minutes, arg_max(t.price, (t.trade_timestamp, t.price, t.volume)) AS price
  FROM pts p JOIN trade_ticks t ON t.symbol = p.symbol
   AND t.trade_timestamp <= p.published_at + p.offset_minutes * INTERVAL 1 MINUTE
  GROUP BY p.article_id, p.offset_minutes
)
SELECT l.article_id AS news_id, CAST(l.offset_minutes AS INTEGER) AS offset_minutes, b.price AS base_price, l.price,
       CASE WHEN b.price > 0 THEN CAST(l.price AS DOUBLE) / CAST(b.price AS DOUBLE) - 1 END AS ret
FROM px l JOIN px b ON b.article_id = l.article_id AND b.offset_minutes = 0
WHERE l.offset_minutes > 0
