-- Articles with at least three same-symbol articles in the hour up to and including their second.
SELECT a.article_id AS news_id, a.symbol, a.published_at, count(*) AS articles_in_window
FROM news_articles a JOIN news_articles b
  ON b.symbol = a.symbol AND b.published_at >= a.published_at - INTERVAL 60 MINUTE AND b.published_at <= a.published_at
GROUP BY a.article_id, a.symbol, a.published_at
HAVING count(*) >= 3
