-- Reaction rows pointing to no stored article.
SELECT r.* FROM reaction_history r
WHERE r.news_id IS NULL OR NOT EXISTS (SELECT 1 FROM news_articles a WHERE a.article_id = r.news_id)
