-- Stored daily rows against the sums of stored bars of the same symbol and day.
WITH b AS (SELECT symbol, CAST(timezone('UTC', window_start) AS DATE) AS event_date,
                  sum(trade_count) AS c, sum(total_volume) AS v FROM bar_history GROUP BY ALL)
SELECT d.symbol, d.event_date, d.trade_count, CAST(coalesce(b.c, 0) AS BIGINT) AS bar_trade_count, d.total_volume,
       CAST(coalesce(b.v, 0) AS DECIMAL(18,4)) AS bar_volume,
       coalesce(d.trade_count = coalesce(b.c, 0) AND d.total_volume = coalesce(b.v, 0), false) AS matches
FROM daily_history d LEFT JOIN b ON b.symbol = d.symbol AND b.event_date = d.event_date
