"""Compression-like text similarity from Lempel-Ziv phrases.

A Lempel-Ziv (LZ78) parse reads a text left to right and cuts it into
phrases, each the longest phrase seen so far plus one character. Texts that
compress well together share phrases. The phrase set is hashed, and the
smallest hash in each of a fixed number of bins makes the fingerprint; the
share of equal bins estimates the overlap of two phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
_EMPTY = 0xFFFF


def parse_phrases(text: str, phrases: set[str], begun: str = "") -> str:
    """Parse ``text``, adding its phrases to ``phrases``; ``begun`` and the result are the unfinished phrase before and after."""
    for char in text:
        begun += char
        if begun not in phrases:
            phrases.add(begun)
            begun = ""
    return begun


def signature(phrases: set[str]) -> np.ndarray:
    """The smallest hash of the phrases in each bin, cut to 16 bits; ``0xFFFF`` marks an empty bin."""
    if not phrases:
        return np.full(BINS, _EMPTY, "<u2")
    hashes = pd.util.hash_array(np.array(list(phrases), dtype=object), categorize=False)
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, hashes % np.uint64(BINS), hashes)
    short = ((least >> np.uint64(8)) % np.uint64(_EMPTY)).astype("<u2")
    short[least == np.iinfo(np.uint64).max] = _EMPTY
    return short


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap (Jaccard) of two phrase sets, 1 for two empty ones."""
    used = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def fingerprint(text: str) -> np.ndarray:
    """Signature of a whole text. An unfinished last phrase is a known one, so it adds nothing."""
    phrases: set[str] = set()
    parse_phrases(text, phrases)
    return signature(phrases)


class EditedDocument:
    """A document's fingerprint, and that of an edit which keeps its first half; the half is parsed once."""

    def __init__(self, key: int, text: str):
        self.key, self.text, self.replaced = key, text, len(text) // 2
        self.kept = text[: len(text) - self.replaced]
        self.phrases: set[str] = set()
        self.begun = parse_phrases(self.kept, self.phrases)
        whole = set(self.phrases)
        parse_phrases(text[len(self.kept) :], whole, self.begun)
        self.print = signature(whole)

    def row(self, following: EditedDocument) -> tuple:
        ending = following.text[: self.replaced]
        parse_phrases(ending, self.phrases, self.begun)
        edited = signature(self.phrases)
        digest = hashlib.sha256((self.kept + ending).encode("utf-8", "surrogatepass")).hexdigest()
        return (self.key, len(self.text), digest, self.print.tobytes().hex(), edited.tobytes().hex(),
                likeness(self.print, edited), likeness(self.print, following.print))


def with_next(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, text, part, guest)`` laid out so that each document is followed by the next by id.

    Every partition holds a range of ids in order and, at its end, a copy
    (``guest``) of the document that starts the next range; after the last
    range comes the first document of all.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(cuts, np.float64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.float64), "right"))

    # One row for each range; the first range follows the last.
    firsts = rows.groupBy(range_of("id").alias("part")).agg(F.min("id").alias("first")).orderBy("part").collect()
    before = {r["first"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}

    @F.pandas_udf("array<struct<part: int, place: int>>")
    def places(ids: pd.Series) -> pd.Series:
        parts = np.searchsorted(bounds, ids.to_numpy(np.float64), "right")
        return pd.Series([[{"part": p, "place": 0}] + ([{"part": before[i], "place": 1}] if i in before else [])
                          for i, p in zip(ids.tolist(), parts.tolist())])

    return (rows.select("id", "text", F.explode(places("id")).alias("at")).select("id", "text", "at.part", (F.col("at.place") == 1).alias("guest"))
            .repartitionById(parts, "part").sortWithinPartitions("guest", "id", "text"))


def edit_likeness(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react to an edit: one row per document with its own and its edited text's fingerprint.

    The edited text has its last half (``n_chars // 2`` code points) replaced
    by as many from the start of the next document by id, or all it has; the
    first document follows the last. ``near_edited`` and ``near_next`` are
    the likeness to the edited text and to the next document. A null text is
    empty. Ids must not be null; rows that repeat an id follow each other in
    the order of their texts. Other columns are ignored.
    """

    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last document read, waiting for the next one
        for batch in batches:
            rows = []
            for key, text, guest in zip(batch["id"], batch["text"], batch["guest"]):
                if guest and held is None:
                    continue  # another row with the id of the first guest
                document = EditedDocument(key, text)
                if held is not None:
                    rows.append(held.row(document))
                held = None if guest else document
            yield pd.DataFrame(rows, columns=columns)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id_column, text_column).select("id", "text", "guest").mapInPandas(compare, schema).withColumnRenamed("id", id_column)
