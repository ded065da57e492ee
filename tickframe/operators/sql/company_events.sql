-- Daily view: trade days left-joined to that day's news count and headlines.
WITH dt AS (
WITH g AS (
  SELECT symbol, CAST(timezone('UTC', trade_timestamp) AS DATE) AS event_date, count(*) AS trade_count,
         CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume,
         sum(CAST(price * 10000 AS HUGEINT)) AS ps, min(price) AS min_price, max(price) AS max_price
  FROM trade_ticks GROUP BY ALL
), x AS (
  SELECT *, CAST(min_price * 10000 AS HUGEINT) AS mn, (CAST(max_price * 10000 AS HUGEINT) - CAST(min_price * 10000 AS HUGEINT)) * 1000000 AS rn
  FROM g
)
SELECT symbol, event_date, trade_count, total_volume,
       CAST(CAST((2 * abs(ps) + trade_count) // (2 * trade_count) * sign(ps) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) AS avg_price,
       min_price, max_price,
       CASE WHEN mn > 0 THEN CAST(CAST((2 * rn + mn) // (2 * mn) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS price_range_pct
FROM x
), dn AS (
SELECT symbol, CAST(timezone('UTC', published_at) AS DATE) AS event_date, count(*) AS news_count,
       list(headline ORDER BY published_at DESC, article_id DESC) AS headlines
FROM news_articles GROUP BY ALL
)
SELECT dt.symbol, dt.event_date, coalesce(dn.news_count, 0) AS news_count, dt.trade_count, dt.total_volume,
       dt.avg_price, dt.price_range_pct, dn.headlines AS top_headlines
FROM dt LEFT JOIN dn ON dt.symbol = dn.symbol AND dt.event_date = dn.event_date
