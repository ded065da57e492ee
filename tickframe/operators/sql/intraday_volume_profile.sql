-- Mean share of session volume per five-minute slot over each symbol's session days.
WITH t AS (
  SELECT symbol, volume, CAST(timezone('UTC', trade_timestamp) AS DATE) AS day,
         (hour(timezone('UTC', trade_timestamp)) * 60 + minute(timezone('UTC', trade_timestamp))) AS m
  FROM trade_ticks
), s AS (
  SELECT symbol, day, (m - 870) // 5 AS slot, sum(volume) AS v FROM t WHERE m >= 870 AND m < 1260 GROUP BY ALL
), d AS (
  SELECT symbol, day, sum(v) AS dv FROM s GROUP BY ALL HAVING sum(v) <> 0
), slots AS (
  SELECT range AS slot FROM range(78)
), grid AS (
  SELECT d.symbol, d.day, d.dv, slots.slot FROM d, slots
)
SELECT g.symbol, lpad(CAST((870 + g.slot * 5) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((870 + g.slot * 5) % 60 AS VARCHAR), 2, '0') AS slot,
       count(*) AS days, avg(coalesce(CAST(s.v AS DOUBLE) / CAST(g.dv AS DOUBLE), 0)) AS mean_share
FROM grid g LEFT JOIN s ON s.symbol = g.symbol AND s.day = g.day AND s.slot = g.slot
GROUP BY g.symbol, g.slot
