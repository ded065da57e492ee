-- Ten-minute epoch windows between the first and last storage time with nothing stored.
WITH ids AS (SELECT DISTINCT epoch_us(ingested_at) // 600000000 AS id FROM trade_ticks WHERE ingested_at IS NOT NULL),
     b AS (SELECT min(id) AS lo, max(id) AS hi FROM ids),
     cal AS (SELECT range AS id FROM b, range(b.lo, b.hi + 1))
SELECT make_timestamp(id * 600000000) AS window_start, make_timestamp((id + 1) * 600000000) AS window_end
FROM cal WHERE id NOT IN (SELECT id FROM ids)
