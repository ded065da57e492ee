-- Follow the first move after each stored article for an hour; results per day of entry.
WITH b AS (
  SELECT a.article_id, a.symbol,
         arg_max(t.price, (t.trade_timestamp, t.price, t.volume)) FILTER (WHERE t.trade_timestamp <= a.published_at) AS before,
         min((t.trade_timestamp, t.price, t.volume)) FILTER (WHERE t.trade_timestamp > greatest(a.published_at, a.ingested_at)) AS e
  FROM news_articles a JOIN trade_ticks t ON t.symbol = a.symbol
  WHERE a.ingested_at IS NOT NULL
  GROUP BY ALL
), p AS (
  SELECT article_id, symbol, before, e[1] AS entry_at, e[2] AS entry FROM b WHERE before > 0 AND e[2] > 0 AND before <> e[2]
), r AS (
  SELECT p.article_id, p.entry_at,
         (CAST(arg_max(t.price, (t.trade_timestamp, t.price, t.volume)) AS DOUBLE) / CAST(p.entry AS DOUBLE) - 1)
           * CASE WHEN p.entry > p.before THEN 1 ELSE -1 END AS gain
  FROM p JOIN trade_ticks t ON t.symbol = p.symbol AND t.trade_timestamp <= p.entry_at + INTERVAL 60 MINUTE
  GROUP BY p.article_id, p.entry_at, p.entry, p.before
)
SELECT CAST(timezone('UTC', entry_at) AS DATE) AS entry_date, count(*) AS positions, count(*) FILTER (WHERE gain > 0) AS wins, avg(gain) AS mean_return
FROM r GROUP BY ALL
