-- Trades stored in the ten minutes before 2026-03-04 15:02:30 UTC, and the stale verdict.
WITH r AS (SELECT count(*) AS c, max(trade_timestamp) AS lt, max(ingested_at) AS li FROM trade_ticks
           WHERE ingested_at >= TIMESTAMPTZ '2026-03-04 15:02:30+00' - INTERVAL 10 MINUTE),
     k AS (SELECT max(trade_timestamp) AS m FROM trade_ticks)
SELECT r.c AS recent_count, r.lt AS latest_trade, r.li AS latest_ingested, k.m AS last_known_trade, r.c = 0 AS is_stale
FROM r, k
