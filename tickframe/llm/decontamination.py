"""Benchmark passages in training documents, found with a positional inverted index.

The index holds where every benchmark term occurs in the documents. A passage
is looked up from its rarest terms: their places, shifted by the term's offset
in the passage, name the only alignments at which the passage can begin. The
places of the other terms are fetched for these alignments alone. Everything is
a DataFrame operation, so no text leaves Spark's own memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.joins import bounded_broadcast
from tickframe.llm.tables import materialise

#: Runs of ASCII letters, ASCII digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.array().cast("array<string>"))


def _lowered(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


class Passages:
    """The distinct word sequences of a benchmark.

    ``items``: (item_id, passage). ``terms``: (term, word). ``words``: one row
    per word of a passage (passage, place, term, length). Items that are null
    or hold no word are in none of them.
    """

    def __init__(self, benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text") -> None:
        texts = benchmark.select(F.col(item_column).alias("item_id"), F.transform(_words(F.col(text_column)), _lowered).alias("words")).where(
            F.size("words") > 0)
        texts = materialise(texts, "benchmark-texts")
        passages = materialise(texts.select("words").distinct().withColumn("passage", F.monotonically_increasing_id()), "passages")
        placed = passages.select("passage", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
        self.items = materialise(texts.join(passages, "words").select("item_id", "passage").distinct(), "benchmark-items")
        self.terms = materialise(placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "benchmark-terms")
        self.words = materialise(placed.join(self.terms, "word").select("passage", "place", "term", "length"), "passage-words")


def build_index(documents: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the postings of ``terms`` in all documents: (doc, place, term), places counted from 1.

    Each document also has one row at place 0 with ``doc_id`` and ``n_words``.
    ``doc`` numbers the rows of ``documents``, whose ids may be null or repeat.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("doc"), F.col(id_column).alias("doc_id"), _words(F.col(text_column)).alias("words"))
    placed = texts.select("doc", "doc_id", F.size("words").alias("n_words"),
                          F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("place", "word"))
    known = placed.withColumn("word", _lowered(F.col("word"))).join(bounded_broadcast(terms), "word", "left")
    return materialise(known.where("place = 0 or term is not null").select("doc", "doc_id", "n_words", "place", "term"), "postings")


def _windows(passages: Passages, postings: DataFrame, window_words: int) -> DataFrame:
    """(passage, start, terms): every window all of whose terms occur, its terms as (count, place, term), rarest first."""
    counts = postings.groupBy("term").agg(F.count("*").alias("count"))
    last = F.greatest(F.col("length") - window_words, F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - window_words + 1, F.lit(0)), F.least("place", last))
    inside = passages.words.join(counts, "term").withColumn("start", F.explode(starts))
    windows = inside.groupBy("passage", "start", "length").agg(F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("terms"))
    return windows.where(F.size("terms") == F.least("length", F.lit(window_words))).select("passage", "start", "terms")


def exact_matches(index: DataFrame, passages: Passages, window_words: int = 10) -> DataFrame:
    """(doc, passage, first, last): where ``window_words`` or more consecutive words of a passage occur, as far as they agree.

    A passage of fewer words must occur whole. Matches of one passage at
    different alignments are rows of their own and may overlap.
    """
    postings = index.where("place > 0").select("doc", "place", "term")
    windows = _windows(passages, postings, window_words)
    # The rarest and the second rarest term of a window; a window of one word has the same for both.
    rare, next_rare = F.col("terms")[0], F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0])
    anchors = materialise(windows.select("passage", rare["place"].alias("own"), rare["term"].alias("term"), next_rare["place"].alias("next"),
                                         next_rare["term"].alias("next_term")).distinct(), "anchors")
    shift = F.col("place") - F.col("own")
    begun = materialise(postings.join(anchors, "term").select(
        "doc", "passage", shift.alias("shift"), (shift + F.col("next")).alias("place"), F.col("next_term").alias("term")), "alignments")
    next_postings = postings.join(anchors.select(F.col("next_term").alias("term")).distinct(), "term", "left_semi")
    aligned = materialise(begun.join(next_postings, ["doc", "place", "term"], "left_semi").select("doc", "passage", "shift").distinct(), "alignments")
    asked = aligned.join(passages.words.withColumnRenamed("place", "own"), "passage").withColumn("place", F.col("shift") + F.col("own"))
    met = postings.join(asked, ["doc", "place", "term"]).select("doc", "passage", "shift", "place", "length")
    # Consecutive places differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("doc", "passage", "shift").orderBy("place"))
    runs = met.withColumn("run", F.col("place") - rank).groupBy("doc", "passage", "shift", "run", "length").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least("length", F.lit(window_words))).select("doc", "passage", "first", "last")


def near_matches(index: DataFrame, passages: Passages, window_words: int = 10, within: int = 15) -> DataFrame:
    """(doc, passage): where all terms of a window of the passage occur, in any order, among ``within`` consecutive words.

    Starts from each place of the window's rarest term and gathers the places
    of its other terms around it.
    """
    postings = index.where("place > 0").select("doc", "place", "term")
    windows = materialise(_windows(passages, postings, window_words).select("passage", F.transform("terms", lambda t: t["term"]).alias("terms"))
                          .select("passage", F.col("terms")[0].alias("term"), F.array_distinct("terms").alias("terms")).distinct()
                          .withColumn("window", F.monotonically_increasing_id()), "windows")
    # Places of a document meet by stretches of `within` words.
    stretch = lambda place: F.floor(place / F.lit(within))
    stored = postings.withColumn("stretch", stretch(F.col("place")))
    around = F.sequence(stretch(F.col("centre") - within + 1), stretch(F.col("centre") + within - 1))

    def beside(rows: DataFrame) -> DataFrame:
        """``rows`` with every ``place`` of their ``term`` that can share ``within`` words with their ``centre``."""
        return rows.withColumn("stretch", F.explode(around)).join(stored, ["doc", "stretch", "term"]).where(
            F.abs(F.col("place") - F.col("centre")) < within)

    seeds = postings.withColumnRenamed("place", "centre").join(windows, "term")
    next_rare = F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0])
    key = ["window", "passage", "doc", "centre", "terms"]
    likely = materialise(beside(seeds.withColumn("term", next_rare)).select(*key).distinct(), "likely")
    ahead = Window.partitionBy("window", "doc", "centre").orderBy("place").rangeBetween(0, within - 1)
    held = F.size(F.collect_set("term").over(ahead))
    return beside(likely.withColumn("term", F.explode("terms"))).withColumn("held", held).where(
        F.col("held") == F.size("terms")).select("doc", "passage").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How much of every document stands in the benchmark.

    One row per document: its id, ``n_words``, ``n_hit`` (words inside a
    stretch of ``window_words`` that a benchmark item holds too), ``n_items``
    (items with such a stretch), ``items_sha256`` (of their ids in string
    order, joined by commas) and ``contaminated``. An item of fewer words must
    occur whole. A null text has no words. Items that repeat an id count once,
    and an item without an id adds to ``n_hit`` only.
    """
    passages = Passages(benchmark)
    index = build_index(documents, passages.terms, id_column, text_column)
    matches = materialise(exact_matches(index, passages, window_words), "matches")
    before = F.max("last").over(Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("last") - F.greatest(F.coalesce(before, F.lit(0)), F.col("first") - 1), F.lit(0))
    hits = matches.withColumn("fresh", fresh).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    items = matches.select("doc", "passage").distinct().join(passages.items, "passage").groupBy("doc").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return index.where("place = 0").join(hits, "doc", "left").join(items, "doc", "left").select(
        F.col("doc_id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
