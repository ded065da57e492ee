-- Trades stored after every hourly refresh whose two-hour lookback could include them.
WITH t AS (
  SELECT symbol, volume, trade_timestamp,
         CASE WHEN epoch_us(ingested_at) % 3600000000 = 0 THEN epoch_us(ingested_at)
              ELSE (epoch_us(ingested_at) // 3600000000 + 1) * 3600000000 END AS ceil_us
  FROM trade_ticks WHERE ingested_at IS NOT NULL
)
SELECT symbol, make_timestamp((epoch_us(trade_timestamp) // 3600000000) * 3600000000
         + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 5) * 5 * 60000000) AS window_start,
       count(*) AS missed_trades, CAST(sum(volume) AS DECIMAL(18,4)) AS missed_volume
FROM t WHERE epoch_us(trade_timestamp) < ceil_us - 7200000000
GROUP BY ALL
