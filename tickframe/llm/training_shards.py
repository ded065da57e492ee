"""Token sequences in a reproducible random training order, as fixed-stride binary shards.

Documents are tokenised and joined end to end, with an end token after each,
and cut into sequences of equal length. Sequences are numbered as they are
made, and a keyed Feistel permutation of the numbers gives each its place in
the training order. How many sequences a partition makes is only bounded
beforehand, by its bytes, which saves tokenising twice; so numbers, and the
places they map to, have gaps, and a sequence's slot is its rank among the
places taken. A shard holds an equal range of places in order. All its
records have the same size, so a reader finds a slot by the shards' sizes and
a division, and can stop and go on anywhere.

A record is, little-endian: number of tokens (uint32), id of the document it
starts in (int64), the token ids (uint16 each, zero-filled), and a line feed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.byte_tokens import load_tokenizer

HEADER = np.dtype([("n_tokens", "<u4"), ("first_id", "<i8")])
NO_DOCUMENT = -(2**63)
_SHARD = re.compile(r"part-(\d+)")


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed one-to-one mapping of the numbers below ``size`` onto themselves.

    A balanced Feistel network permutes the next even power of two; a result
    beyond ``size`` is fed through again until it falls inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for i in range(rounds):
            mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << half) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def _sequences(batches: Iterator[pd.DataFrame], tokenizer_path: str, length: int, end_token: int) -> Iterator[tuple[int, np.ndarray]]:
    """(id of the document a sequence starts in, its token ids), the last one possibly shorter."""
    tokenizer = load_tokenizer(tokenizer_path)
    end = np.array([end_token], "<u4").tobytes()
    size = 4 * length
    rest, rest_id = b"", NO_DOCUMENT
    for batch in batches:
        for key, text in zip(batch["id"], batch["text"]):
            own_id = NO_DOCUMENT if pd.isna(key) else int(key)
            rest_id = rest_id if rest else own_id
            rest += tokenizer.encode(text or "") + end
            at = 0
            while len(rest) - at >= size:
                yield rest_id, np.frombuffer(rest, "<u4", length, at)
                at, rest_id = at + size, own_id
            rest = rest[at:]
    if rest:
        yield rest_id, np.frombuffer(rest, "<u4")


def write_training_shards(docs: DataFrame, path: str, tokenizer_path: str, sequence_tokens: int = 2048, shard_sequences: int = 4096,
                          key: int = 20_260_302, end_token: int = 50256, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` as training shards of about ``shard_sequences`` sequences under ``path``, which must not exist.

    ``docs`` is read twice, first for its sizes only, and must come in the
    same partitions both times, as a table read from files does; a partition
    that outgrows its bound stops the job. A null text is an empty document
    (its end token only), a null id is stored as the smallest 64-bit number,
    repeated rows are repeated, and other columns are ignored. Token ids must
    be below 65,536.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # One small row for each input partition. A text has at most as many tokens as bytes.
    most = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    bytes_of = {r["part"]: r["most"] for r in rows.groupBy(F.spark_partition_id().alias("part")).agg(most.alias("most")).collect()}
    firsts, total = {}, 0
    for part in sorted(bytes_of):
        firsts[part], total = total, total - (-bytes_of[part] // sequence_tokens)
    # Bytes for each token differ by language; four make shards of about the size asked for.
    shards = total // (4 * shard_sequences) + 1

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        made, held = 0, []

        def out() -> pd.DataFrame:
            if made * sequence_tokens >= bytes_of[part] + sequence_tokens:
                raise ValueError(f"partition {part} has grown since it was first read; store the documents in files first")
            places = permute(np.arange(firsts[part] + made - len(held), firsts[part] + made), total, key)
            return pd.DataFrame({"place": places, "record": held})

        for first_id, tokens in _sequences(batches, tokenizer_path, sequence_tokens, end_token):
            body = np.zeros(sequence_tokens, "<u2")
            body[: len(tokens)] = tokens
            held.append(np.array([(len(tokens), first_id)], HEADER).tobytes() + body.tobytes())
            made += 1
            if len(held) == 1024:
                yield out()
                held = []
        if held:
            yield out()

    (rows.mapInPandas(records, "place long, record binary")
     .repartitionById(shards, F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
     .sortWithinPartitions("place")
     # Spark's text sink writes a string's bytes as they are, to any file system and with its commit protocol.
     .select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path))


def read_training_shards(spark: SparkSession, path: str, sequence_tokens: int = 2048, with_tokens: bool = True, first_slot: int = 0) -> DataFrame:
    """What the shards hold: ``(slot, shard, byte_offset, n_tokens, first_doc_id, ids_crc32, tokens)``, one row per sequence.

    ``tokens`` is null unless asked for. Training that stopped goes on with
    ``first_slot``; shards before it are not read. Each shard is read whole by one task.
    """
    stride = HEADER.itemsize + 2 * sequence_tokens + 1
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    # One small row for each shard.
    sizes = sorted((int(_SHARD.search(r["path"])[1]), r["length"] // stride) for r in files.select("path", "length").collect())
    firsts = dict(zip([shard for shard, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))

    unread = [shard for shard, n in sizes if firsts[shard] + n > first_slot]
    if first_slot:
        files = files.where(F.regexp_extract("path", _SHARD.pattern, 1).cast("int").isin(unread)) if unread else files.limit(0)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                shard = int(_SHARD.search(name)[1])
                data = np.frombuffer(content, np.uint8).reshape(-1, stride)
                for at in range(max(0, first_slot - firsts[shard]), len(data), 1024):
                    rows = np.ascontiguousarray(data[at : at + 1024])
                    heads = np.ascontiguousarray(rows[:, : HEADER.itemsize]).view(HEADER)[:, 0]
                    tokens = [r[HEADER.itemsize : -1].view("<u2")[:n] for r, n in zip(rows, heads["n_tokens"])]
                    place = np.arange(at, at + len(rows))
                    yield pd.DataFrame({
                        "slot": firsts[shard] + place, "shard": shard, "byte_offset": place * stride, "n_tokens": heads["n_tokens"].astype("int64"),
                        "first_doc_id": pd.array([None if i == NO_DOCUMENT else i for i in heads["first_id"].tolist()], "Int64"),
                        "ids_crc32": [zlib.crc32(t.astype("<u4").tobytes()) for t in tokens], "tokens": [t.astype("int32") for t in tokens] if with_tokens else None})

    return files.select("path", "content").mapInPandas(
        parse, "slot long, shard int, byte_offset long, n_tokens long, first_doc_id long, ids_crc32 long, tokens array<int>")
