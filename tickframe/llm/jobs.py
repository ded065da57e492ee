"""Jobs ``(spark, tables_dir) -> DataFrame`` that apply the corpus operators to stored tables.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, on every executor. Files are written to new folders
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (bpe_transducer, decontamination, language_id, main_text, neighbours, packing, phrase_fingerprint, simhash, source_mix,
                           training_shards, warc, whitening)
from tickframe.session import prepare, scratch_path
from tickframe.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as 2048-token sequences in training order, written as binary shards and read back.

    One row per sequence: its place (``slot``), shard and byte offset, token
    count, the document it starts in and a checksum of its ids.
    """
    docs = read_table(prepare(spark), tables_dir, "documents")
    path = scratch_path(spark, "training-shards")
    training_shards.write_training_shards(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return training_shards.read_training_shards(spark, path, with_tokens=False).drop("tokens")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record, repeated payloads as revisits."""
    pages = read_table(prepare(spark), tables_dir, "pages")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    vectors = read_table(prepare(spark), tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(prepare(spark), tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return bpe_transducer.token_counts(read_table(prepare(spark), tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(prepare(spark), tables_dir, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited form of it, with their likeness."""
    return phrase_fingerprint.edit_likeness(read_table(prepare(spark), tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    mixed = source_mix.mix_sources(read_table(prepare(spark), tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(prepare(spark), tables_dir, "pages"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as the search finds."""
    return packing.pack_documents(read_table(prepare(spark), tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a benchmark item, in stretches of ten or more."""
    return decontamination.contamination(read_table(prepare(spark), tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(read_table(prepare(spark), tables_dir, "embeddings"))
