"""Which company an article is about, learned from articles that name only one.

An article returned for several companies is stored under the first of them,
whichever it is about. Articles that name a single company show which words go
with it; a naive Bayes model of these words then judges every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.news_analytics import named_symbols

#: Share of a company's articles in which a word that it never had is still expected.
UNSEEN = 1e-3


def with_words(news: DataFrame) -> DataFrame:
    """(article_id, symbol, words, example): the distinct words of headline and summary, and whether only the own symbol is named."""
    text = F.lower(F.concat_ws(" ", "headline", "summary"))
    named = named_symbols(news).groupBy("article_id").agg(F.count("*").alias("named"))
    return news.select("article_id", "symbol", F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"))).alias("words"),
                       text.rlike(r"\p{L}").alias("has_letter")).join(named, "article_id").withColumn("example", F.col("named") == 1).drop("named")


def learn_subjects(articles: DataFrame, max_symbols: int = 10) -> DataFrame:
    """One row per telling word, with the companies it goes with: (word, entries of symbol, with_word, examples).

    ``with_word`` of a company's ``examples`` have the word. A word that more
    than ``max_symbols`` companies share says little about any and is left out
    (one more is kept, since an article is later judged without its own words).
    A row without a word holds the two companies with the most examples.
    """
    examples = articles.where("example")
    sizes = examples.groupBy("symbol").agg(F.count("*").alias("examples"))
    counts = examples.select("symbol", F.explode("words").alias("word")).groupBy("word", "symbol").agg(F.count("*").alias("with_word"))
    entry = F.struct("symbol", "with_word", "examples")
    # The companies of a common word are counted before they are gathered.
    telling = counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") <= max_symbols + 1).drop("n")
    words = counts.join(telling, "word").join(sizes, "symbol").groupBy("word").agg(F.collect_list(entry).alias("entries"))
    largest = sizes.orderBy(F.desc("examples"), F.desc("symbol")).limit(2).withColumn("with_word", F.lit(0).cast("long"))
    return words.unionByName(largest.agg(F.collect_list(entry).alias("entries")).withColumn("word", F.lit(None).cast("string")))


def judge_subjects(articles: DataFrame, model: DataFrame, max_symbols: int = 10) -> DataFrame:
    """(article_id, symbol, text_symbol, score, misfiled) for every article.

    ``text_symbol`` is the likeliest company of the text and ``score`` its
    probability; both are NULL for a text without letters and where there is no
    example to learn from. An example is judged as if the model had never seen it.
    """
    total = articles.where("example").count()
    asked = articles.where("has_letter").select("article_id", F.col("symbol").alias("own"), "example", F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    known = model.withColumn("word", F.coalesce("word", F.lit("")))  # every text also asks for the largest companies
    seen = F.when(F.col("example") & (F.col("e.symbol") == F.col("own")), 1).otherwise(0)
    alone = F.exists("entries", lambda e: F.col("example") & (e["symbol"] == F.col("own")) & (e["with_word"] == 1))
    met = asked.join(known, "word").where((F.size("entries") - alone.cast("int") <= max_symbols) | (F.col("word") == "")).select("article_id", "own", "example", F.explode("entries").alias("e"))
    met = met.select("article_id", "example", "e.symbol", (F.col("e.examples") - seen).alias("examples"), F.greatest(F.col("e.with_word") - seen, F.lit(0)).alias("with_word"))
    evidence = F.log(F.col("with_word") / F.col("examples") + UNSEEN) - F.log(F.lit(UNSEEN))
    weights = met.where("examples > 0").groupBy("article_id", "example", "symbol", "examples").agg((F.log("examples") + F.sum(evidence)).alias("weight"))
    best = Window.partitionBy("article_id")
    scaled = weights.withColumn("top", F.max("weight").over(best)).groupBy("article_id", "example").agg(
        F.max_by("symbol", F.struct("weight", "examples", "symbol")).alias("text_symbol"), F.max("top").alias("top"),
        F.sum(F.exp(F.col("weight") - F.col("top"))).alias("mass"), F.sum("examples").alias("covered"))
    # Companies that share no telling word with the text count by their number of examples.
    others = (total - F.col("example").cast("int") - F.col("covered")) * F.exp(-F.col("top"))
    judged = scaled.select("article_id", "text_symbol", (1 / (F.col("mass") + others)).alias("score"))
    return articles.select("article_id", "symbol").join(judged, "article_id", "left").withColumn("misfiled", F.col("text_symbol") != F.col("symbol"))


def share_right(articles: DataFrame, judged: DataFrame) -> DataFrame:
    """One row: the examples that were judged, and the share of them given their own company."""
    examples = judged.where("text_symbol is not null").join(articles.where("example").select("article_id"), "article_id", "left_semi")
    return examples.agg(F.count("*").alias("examples"), F.avg((~F.col("misfiled")).cast("double")).alias("share_right"))
