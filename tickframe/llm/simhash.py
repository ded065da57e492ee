"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints that differ in at most ``d`` bits lie within ``d / 2`` flips
of a common word. The words of a covering code serve as anchors: every word
has an anchor within the covering radius. Each fingerprint is therefore
copied to all anchors within the covering radius plus the flips, and only
fingerprints at the same anchor are compared. The code joins two
Golay codes (23 bits, radius 3) and a Hamming code (15 bits, radius 1); they
are perfect, so each word has exactly one nearest anchor, and there are 2^35
anchors.

Anchors crowded with different fingerprints, as large groups of near copies
give, use the trivial code of radius 0 instead: every word is an anchor, and
none can hold more fingerprints than lie within the flips of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.tables import materialise

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_UPPER = {c: c + 32 for c in range(65, 91)}
#: (first bit, length, generator polynomial, radius) of each code.
_CODES = ((0, 23, 0b110001110101, 3), (23, 23, 0b110001110101, 3), (46, 15, 0b10011, 1))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: bit ``i`` is set if it is set in over half of the hashes of its word shingles.

    A-Z count as a-z. Fewer words than a shingle holds form one shingle; a text without words gives 0.
    """
    words = _WORDS.findall((text or "").translate(_UPPER))
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass"), 42) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _nearest_errors(length: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For a cyclic code: the syndrome of each single bit, and for each syndrome the bits to flip to reach the nearest code word."""
    degree = generator.bit_length() - 1
    single, word = np.zeros(length, np.int64), 1
    for i in range(length):
        single[i] = word
        word <<= 1
        if word >> degree:
            word ^= generator
    flips = np.zeros(1 << degree, np.uint64)
    for n in range(1, radius + 1):
        for bits in combinations(range(length), n):
            flips[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, flips


def anchors(words: np.ndarray, flips: int) -> list[np.ndarray]:
    """For each 64-bit word, the distinct anchors nearest to it and to all words within ``flips`` bits of it."""
    tables = [_nearest_errors(length, generator, radius) for _, length, generator, radius in _CODES]
    syndromes, parts = [], []
    for (first, length, _, _), (single, _) in zip(_CODES, tables):
        part = (words >> np.uint64(first)) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(words), np.int64)
        for i in range(length):
            syndrome ^= np.where((part >> np.uint64(i)) & np.uint64(1), single[i], 0)
        syndromes.append(syndrome)
        parts.append(part)
    coded = [(code, i) for code, (_, length, _, _) in enumerate(_CODES) for i in range(length)]
    found = []
    for n in range(flips + 1):
        for bits in combinations(coded, n):
            anchor = np.zeros(len(words), np.uint64)
            for code, (single, errors) in enumerate(tables):
                own = [i for c, i in bits if c == code]
                turned = int(np.bitwise_xor.reduce(single[own])) if own else 0
                word = parts[code] ^ np.uint64(sum(1 << i for i in own)) ^ errors[syndromes[code] ^ turned]
                anchor |= word << np.uint64(_CODES[code][0])
            found.append(anchor)
    return [np.unique(row) for row in np.stack(found, axis=1)] if len(words) else []


def balls(words: np.ndarray, flips: int) -> list[np.ndarray]:
    """For each 64-bit word, all words within ``flips`` bits of it: the anchors of the code of radius 0."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(64), n)]
    return list(words[:, None] ^ np.array(masks, np.uint64)[None, :])


def _copies(prints: DataFrame, to_anchors, flips: int) -> DataFrame:
    @F.pandas_udf("array<long>")
    def anchor(p: pd.Series) -> pd.Series:
        return pd.Series([a.view(np.int64) for a in to_anchors(p.to_numpy(np.int64).view(np.uint64), flips)], dtype=object)

    return prints.select("print", F.explode(anchor("print")).alias("anchor"))


def _pairs(copies: DataFrame, max_bits: int) -> DataFrame:
    """Different fingerprints at one anchor that differ in at most ``max_bits`` bits."""
    left, right = copies.withColumnRenamed("print", "a"), copies.withColumnRenamed("print", "b")
    return left.join(right, "anchor").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_fingerprints(prints: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """All pairs ``(a, b)`` of different values of ``print`` (long, distinct) that differ in at most ``max_bits`` bits."""
    flips = (max_bits + 1) // 2
    copies = materialise(_copies(prints, anchors, flips), "anchors")
    shared = copies.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    held = materialise(copies.join(shared, "anchor"), "shared-anchors")
    sparse = _pairs(held.where(F.col("n") <= crowd).select("print", "anchor"), max_bits)
    crowded = held.where(F.col("n") > crowd).select("print").distinct()
    return sparse.union(_pairs(materialise(_copies(crowded, balls, flips), "near-words"), max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per document: documents linked directly or through others share a component.

    ``component_id`` is the smallest id in the component. A null or wordless
    text has fingerprint 0 and is linked like any other. Repeated rows each
    give a row; other columns of ``docs`` are ignored.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": values.view(np.int64)})

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = materialise(rows.mapInPandas(hashed, f"id {id_type}, print long"), "fingerprints")
    distinct = materialise(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("print"), max_bits))
    joined = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("print", "component_id")
    return prints.join(classes, "print").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
