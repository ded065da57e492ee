-- Return in the hour after each article, less the mean return of the other symbols on the watchlist.
WITH t AS (
  SELECT symbol, trade_timestamp AS ts, arg_max(price, (price, volume)) AS price FROM trade_ticks GROUP BY ALL
), p AS (
  SELECT a.article_id, s.symbol, s.symbol = a.symbol AS own, a.published_at AS t0, a.published_at + INTERVAL 60 MINUTE AS t1
  FROM news_articles a, (SELECT symbol FROM watchlist UNION SELECT symbol FROM news_articles) s
  WHERE s.symbol = a.symbol OR s.symbol IN (SELECT symbol FROM watchlist)
), b AS (
  SELECT p.*, t.price AS from_price FROM p ASOF JOIN t ON t.symbol = p.symbol AND t.ts <= p.t0
), r AS (
  SELECT b.article_id, b.own, CAST(t.price AS DOUBLE) / CAST(b.from_price AS DOUBLE) - 1 AS ret
  FROM b ASOF JOIN t ON t.symbol = b.symbol AND t.ts <= b.t1
  WHERE b.from_price > 0
), m AS (
  SELECT article_id, max(ret) FILTER (WHERE own) AS own_ret, avg(ret) FILTER (WHERE NOT own) AS market, count(*) FILTER (WHERE NOT own) AS n
  FROM r GROUP BY ALL
)
SELECT a.article_id AS news_id, a.symbol, a.published_at, own_ret AS symbol_return, market AS market_return, n AS market_symbols,
       own_ret - market AS abnormal_return
FROM m JOIN news_articles a USING (article_id) WHERE own_ret IS NOT NULL
