-- News side of the daily view: count and headlines newest first, ties by higher article id.
SELECT symbol, CAST(timezone('UTC', published_at) AS DATE) AS event_date, count(*) AS news_count,
       list(headline ORDER BY published_at DESC, article_id DESC) AS headlines
FROM news_articles GROUP BY ALL
