"""How good or bad an article is for its company, learned from how prices moved after earlier articles.

A word that mostly came before rising prices makes a text sound good, one that
mostly came before falling prices bad. An article is only ever judged by moves
that were over before its day began, so its tone can be set against the price
that followed without hindsight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.time import utc_date
from tickframe.operators.asof import price_path_after_news

#: Stands among the words for every article, so that its counts are those of all articles.
_ANY = ""


def article_words(news: DataFrame) -> DataFrame:
    """(article_id, symbol, published_at, day, words): the distinct words of headline and summary, after an empty word."""
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", "headline", "summary")), F.lit(r"(\p{L}+)"))
    return news.select("article_id", "symbol", "published_at", utc_date("published_at").alias("day"),
                       F.array_distinct(F.concat(F.array(F.lit(_ANY)), words)).alias("words"))


def word_tones(texts: DataFrame, moves: DataFrame, min_symbols: int = 10, caution: float = 10.0) -> DataFrame:
    """(word, day, weight): what each word of a day's articles says about the price, from moves known before that day.

    ``moves`` holds ``article_id``, ``known`` (the first day that may learn
    from the move) and ``up``. The weight is the log odds of a rise with the
    word against those of all articles, after adding ``caution`` articles that
    moved like all others. Words in articles of fewer than ``min_symbols``
    companies are mostly names and get no weight, nor do words without a past.
    """
    learned = texts.select("article_id", F.explode("words").alias("word")).join(moves, "article_id").groupBy("word", F.col("known").alias("day")).agg(
        F.count_if("up").alias("rises"), F.count_if(~F.col("up")).alias("falls"))
    asked = texts.select("day", F.explode("words").alias("word")).distinct()
    none = F.lit(0).cast("long")
    until = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per word and day
    past = learned.unionByName(asked.withColumns({"rises": none, "falls": none})).groupBy("word", "day").agg(
        F.sum("rises").alias("rises"), F.sum("falls").alias("falls")).select(
        "word", "day", F.sum("rises").over(until).alias("rises"), F.sum("falls").over(until).alias("falls"))
    shared = texts.select("symbol", F.explode("words").alias("word")).distinct().groupBy("word").agg(F.count("*").alias("symbols"))
    usual = past.where(F.col("word") == _ANY).select("day", ((F.col("rises") + 1) / (F.col("rises") + F.col("falls") + 2)).alias("share"))
    odds = (F.col("rises") + caution * F.col("share")) / (F.col("falls") + caution * (1 - F.col("share")))
    return (past.where((F.col("word") != _ANY) & (F.col("rises") + F.col("falls") > 0))
            .join(shared.where(F.col("symbols") >= min_symbols), "word", "left_semi").join(usual, "day")
            .select("word", "day", (F.log(odds) - F.log(F.col("share") / (1 - F.col("share")))).alias("weight")))


def news_sentiment(news: DataFrame, trades: DataFrame, horizon_minutes: int = 60, min_symbols: int = 10, caution: float = 10.0) -> DataFrame:
    """(article_id, symbol, published_at, tone, known_words, price_return), one row per article.

    ``tone`` runs from -1 (bad) to 1 (good) and is NULL where no word of the
    text has a past. ``price_return`` is the return from the last price at
    publication to the last one ``horizon_minutes`` later, NULL without a
    price above zero at publication.
    """
    texts = article_words(news)
    returns = price_path_after_news(news, trades, (horizon_minutes,)).select(F.col("news_id").alias("article_id"), F.col("ret").alias("price_return"))
    over = F.greatest(F.col("published_at") + F.make_dt_interval(mins=F.lit(horizon_minutes)), "ingested_at")
    moves = news.select("article_id", F.date_add(utc_date(over), 1).alias("known")).join(returns.where("price_return <> 0"), "article_id").select(
        "article_id", "known", (F.col("price_return") > 0).alias("up"))
    said = texts.select("article_id", "day", F.explode("words").alias("word")).join(word_tones(texts, moves, min_symbols, caution), ["word", "day"])
    tones = said.groupBy("article_id").agg(F.tanh(F.sum("weight") / 2).alias("tone"), F.count("*").alias("known_words"))
    return texts.drop("words", "day").join(tones, "article_id", "left").join(returns, "article_id", "left").select(
        "article_id", "symbol", "published_at", "tone", F.coalesce("known_words", F.lit(0)).cast("long").alias("known_words"), "price_return")


def tone_returns(scored: DataFrame, steps: int = 5) -> DataFrame:
    """What prices did after articles of each tone: (tone_from, tone_to, articles, mean_return, share_up).

    The range of tones is cut into ``steps`` equal parts. Articles without a
    tone or a return are left out.
    """
    part = F.least(F.floor((F.col("tone") + 1) / 2 * steps), F.lit(steps - 1))
    edge = lambda i: (i * 2 / F.lit(steps) - 1).cast("double")
    return scored.where("tone is not null and price_return is not null").groupBy(part.alias("_part")).agg(
        F.count("*").alias("articles"), F.avg("price_return").alias("mean_return"),
        F.avg((F.col("price_return") > 0).cast("double")).alias("share_up")).select(
        edge(F.col("_part")).alias("tone_from"), edge(F.col("_part") + 1).alias("tone_to"), "articles", "mean_return", "share_up")
