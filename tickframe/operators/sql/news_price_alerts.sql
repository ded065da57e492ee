-- First trade in the hour after an article at least 0.5 % away from the VWAP of the 15 minutes before it.
WITH pre AS (
  SELECT a.article_id, a.symbol, a.published_at, sum(t.price * t.volume) / sum(t.volume) AS vwap
  FROM news_articles a JOIN trade_ticks t ON t.symbol = a.symbol
    AND t.trade_timestamp >= a.published_at - INTERVAL 15 MINUTE AND t.trade_timestamp < a.published_at
  GROUP BY ALL HAVING sum(t.volume) <> 0
), hits AS (
  SELECT p.article_id, p.symbol, p.published_at, t.trade_timestamp AS alert_time, t.price AS alert_price, (t.price - vwap) / vwap * 100 AS move,
    row_number() OVER (PARTITION BY p.article_id ORDER BY t.trade_timestamp, t.price, t.volume) AS place
  FROM pre p JOIN trade_ticks t ON t.symbol = p.symbol
    AND t.trade_timestamp BETWEEN p.published_at AND p.published_at + INTERVAL 60 MINUTE
  WHERE vwap > 0 AND t.price > 0 AND abs((t.price - vwap) / vwap * 100) >= 0.5
)
SELECT article_id, symbol, published_at, alert_time, alert_price, CAST(round(move, 4) AS DECIMAL(18,4)) AS move_pct FROM hits WHERE place = 1
