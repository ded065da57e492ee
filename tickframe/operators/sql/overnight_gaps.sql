-- First price of each session against the last of the session before, with the articles published in between.
WITH s AS (
  SELECT symbol, CAST(timezone('UTC', trade_timestamp) AS DATE) AS d,
         arg_min(price, (trade_timestamp, price, volume)) AS o, arg_max(price, (trade_timestamp, price, volume)) AS c
  FROM trade_ticks
  WHERE CAST(timezone('UTC', trade_timestamp) AS TIME) >= TIME '14:30:00' AND CAST(timezone('UTC', trade_timestamp) AS TIME) < TIME '21:00:00'
  GROUP BY ALL
), g AS (
  SELECT symbol, d, o, lag(d) OVER w AS pd, lag(c) OVER w AS pc FROM s WINDOW w AS (PARTITION BY symbol ORDER BY d)
), x AS (
  SELECT g.*, CAST((o - pc) * 10000 AS HUGEINT) * 1000000 AS num, CAST(pc * 10000 AS HUGEINT) AS den FROM g WHERE pd IS NOT NULL
)
SELECT x.symbol, x.d AS session_date, x.pd AS prev_date, x.pc AS prev_close, x.o AS open_price,
       CASE WHEN x.pc > 0 THEN CAST(CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS gap_pct,
       count(a.article_id) AS news_count,
       list(a.headline ORDER BY a.published_at DESC, a.article_id DESC) FILTER (WHERE a.article_id IS NOT NULL) AS headlines
FROM x LEFT JOIN news_articles a ON a.symbol = x.symbol
 AND timezone('UTC', a.published_at) >= x.pd + INTERVAL 21 HOUR
 AND timezone('UTC', a.published_at) < x.d + INTERVAL 870 MINUTE
GROUP BY ALL
