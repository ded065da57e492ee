"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before kept; all but the last return documents with the same columns, and the
last returns the packed pieces. ``run`` applies them, storing each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import language_id, packing, simhash, source_mix
from tickframe.llm.jobs import tokenizer_file
from tickframe.llm.tables import materialise
from tickframe.session import prepare
from tickframe.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language: a null text, or one without letters."""
    model = language_id.train(docs)
    if not model.families:  # no labels to learn from, which says nothing about the texts
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify(docs, model, name="_language").where(F.col("_language.lang") != "und").drop("_language")


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a unique ``_row``, since ids may be null or repeat."""
    return materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; null ids come last."""
    keyed = _with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_bits=2, id_column="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    ids = keyed.select("_row", order.alias("_order"))
    kept = groups.join(ids, "_row").groupBy("component_id").agg(F.min("_order").alias("_first")).select("_first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn."""
    keyed = _with_row_keys(docs)
    mix = source_mix.mix_sources(keyed.withColumn("_key", F.struct("doc_id", "_row")), id_column="_key")
    copies = mix.where("copies > 0").select("_key._row", F.col("copies").alias("_copies"))
    mixed = keyed.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document, repeated ones as often as they occur, into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_target_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
