"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents then have equal
expected numbers of copies, target over size, which are summed up in order of
size. One random offset per source is added, and a document is taken once for
every whole number the running sum passes. Ordering by size makes the words
taken differ from the target by about one long document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import materialise, rank_within

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3) -> DataFrame:
    """``sizes`` (source key columns ``no_source``, ``source``, ``source_size``) with ``target``.

    Sources in code-point order, null last, get the weights in turn. Targets
    share the total of all sizes by weight; a target above ``max_copies``
    times its source's size stops there, and the excess is shared again.
    """
    ranked = rank_within(sizes.withColumn("_all", F.lit(0)), ["_all"], ["no_source", "source"], "_place").drop("_all")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    ranked = materialise(ranked.withColumn("_weight", turn).withColumn("_most", F.col("source_size") * float(max_copies)), "sources")
    share = 0.0  # words for one unit of weight; it only grows, and each round stops at least one more source
    while True:
        full = F.col("_most") <= F.col("_weight") * share
        total, stopped, weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if not total or not weight:
            break
        more = (total - (stopped or 0.0)) / weight
        if more <= share * (1 + 1e-12):
            break
        share = more
    return ranked.withColumn("target", F.least("_most", F.col("_weight") * F.lit(share))).drop("_place", "_weight", "_most")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: ``(id, source, size, source_size, target, copies, taken)``.

    ``size`` counts words (0 for a null text), ``taken`` the words taken with
    repeats. The same table and seed give the same mix. Repeated rows are
    documents of their own. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).isNull().alias("no_source"),
        F.coalesce(F.col(source_column), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ranked = rank_within(rows, ["no_source", "source"], ["size", "id"], "_rank")
    ranked = materialise(ranked, "ranked-documents")
    targets = source_targets(ranked.groupBy("no_source", "source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    offset = F.pmod(F.xxhash64("source", "no_source", F.lit(seed)), F.lit(2**32)) / 2.0**32
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    passed = F.floor((F.col("_rank") + 1) * each + offset) - F.floor(F.col("_rank") * each + offset)
    return (ranked.join(targets, ["no_source", "source"]).withColumn("copies", passed.cast("int"))
            .select(F.col("id").alias(id_column), F.when(~F.col("no_source"), F.col("source")).alias(source_column), "size",
                    "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
