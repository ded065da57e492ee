-- Symbol days with articles and no trades.
SELECT symbol, CAST(timezone('UTC', published_at) AS DATE) AS event_date, count(*) AS news_count
FROM news_articles n
WHERE NOT EXISTS (SELECT 1 FROM trade_ticks t WHERE t.symbol = n.symbol
                  AND CAST(timezone('UTC', t.trade_timestamp) AS DATE) = CAST(timezone('UTC', n.published_at) AS DATE))
GROUP BY ALL
