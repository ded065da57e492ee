-- Bars whose volume is at least three sample deviations from the previous twelve bars' mean.
WITH bars AS (
WITH t AS (
  SELECT symbol, price, volume, trade_timestamp,
         (epoch_us(trade_timestamp) // 3600000000) * 3600000000
           + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 5) * 5 * 60000000 AS bar_us,
         CAST(price * 10000 AS HUGEINT) * CAST(volume * 10000 AS HUGEINT) AS nu,
         CAST(volume * 10000 AS HUGEINT) AS vu
  FROM trade_ticks
), g AS (
  SELECT symbol, bar_us,
         first(price ORDER BY trade_timestamp, price, volume) AS open_price,
         last(price ORDER BY trade_timestamp, price, volume) AS close_price,
         max(price) AS high_price, min(price) AS low_price,
         CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume, count(*) AS trade_count,
         sum(nu) AS n, sum(vu) AS v
  FROM t GROUP BY symbol, bar_us
)
SELECT symbol, make_timestamp(bar_us) AS window_start, make_timestamp(bar_us + 300000000) AS window_end,
       open_price, close_price, high_price, low_price, total_volume, trade_count,
       CASE WHEN v = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * sign(v) * ((2 * abs(n) + abs(v)) // (2 * abs(v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS vwap
FROM g
), s AS (
  SELECT symbol, window_start, total_volume,
         avg(CAST(total_volume AS DOUBLE)) OVER w AS baseline_mean,
         stddev_samp(CAST(total_volume AS DOUBLE)) OVER w AS baseline_sd,
         count(*) OVER w AS n
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, window_start, total_volume, baseline_mean, baseline_sd,
       (CAST(total_volume AS DOUBLE) - baseline_mean) / baseline_sd AS z_score
FROM s WHERE n = 12 AND baseline_sd > 0 AND abs((CAST(total_volume AS DOUBLE) - baseline_mean) / baseline_sd) >= 3.0
