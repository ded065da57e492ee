-- Sessions split where the pause since the previous trade is five minutes or more.
WITH o AS (
  SELECT symbol, trade_timestamp, volume,
         CASE WHEN lag(trade_timestamp) OVER w IS NULL
                OR trade_timestamp - lag(trade_timestamp) OVER w >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM trade_ticks WINDOW w AS (PARTITION BY symbol ORDER BY trade_timestamp)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY trade_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT symbol, min(trade_timestamp) AS session_start, max(trade_timestamp) AS session_end, count(*) AS trade_count,
       CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume
FROM s GROUP BY symbol, sid
