-- One-row quality report at 2026-03-04 15:02:30 UTC.
WITH t AS (SELECT count(*) AS c, max(trade_timestamp) AS m FROM trade_ticks
           WHERE trade_timestamp >= TIMESTAMPTZ '2026-03-04 15:02:30+00' - INTERVAL 1 DAY),
     n AS (SELECT count(*) AS c, max(published_at) AS m FROM news_articles
           WHERE published_at >= TIMESTAMPTZ '2026-03-04 15:02:30+00' - INTERVAL 2 DAY),
     b AS (SELECT count(*) AS c FROM bar_history),
     r AS (SELECT count(*) AS c FROM reaction_history),
     a AS (SELECT count(*) AS c FROM news_articles)
SELECT t.c AS recent_trade_count, t.m AS latest_trade, n.c AS recent_news_count, n.m AS latest_news,
       b.c AS summary_count, CASE WHEN a.c > 0 THEN CAST(r.c AS DOUBLE) / a.c * 100 ELSE 0.0 END AS window_coverage_pct,
       t.c > 0 AND n.c > 0 AS checks_passed
FROM t, n, b, r, a
