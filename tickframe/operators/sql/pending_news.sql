-- Stored articles with no reaction row.
SELECT a.article_id AS news_id, a.symbol, a.published_at FROM news_articles a
WHERE NOT EXISTS (SELECT 1 FROM reaction_history r WHERE r.news_id = a.article_id)
