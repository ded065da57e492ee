"""Web archives (WARC 1.1) whose records share a Zstandard dictionary.

Web pages repeat each other's markup, so a dictionary built from some of them
makes records compress well one by one, and each can still be read alone.
Every archive starts with a skippable frame that holds the dictionary; one
frame per record follows. A page whose payload another record holds already
is written as a revisit without the payload.

Archives are written by Spark's text sink, which puts a string's bytes as
they are into any file system. Its line separator is an empty skippable
frame, which readers of Zstandard files pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import materialise

DICTIONARY_MAGIC = 0x184D2A5D
_NO_PAGE = "ffffffff"
_EMPTY_FRAME = "P*M\x18\0\0\0\0"  # magic number 0x184D2A50 and length 0


def revisits(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``(_id, _digest, _first)`` of all rows whose payload a row with a smaller id holds too; ``_first`` is the smallest."""
    keys = materialise(rows.where(F.octet_length("_payload") >= min_revisit_bytes).select("_id", "_digest"), "payload-digests")
    first = keys.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return keys.join(first, "_digest").where("_id <> _first").select("_id", "_digest", "_first").distinct()


def sample_dictionary(rows: DataFrame, count: int, samples: int = 1000, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A dictionary trained on ``sample_bytes`` of about ``samples`` of ``count`` payloads.

    Hashes of id and payload choose the payloads and the place in each to read from.
    Too few or too uniform payloads cannot train one; their own bytes then serve as a plain dictionary.
    """
    chosen = rows.where(F.pmod(F.xxhash64("_id", "_digest"), F.lit(1_000_003)) <= 1_000_003 * samples / max(count, 1))
    start = F.pmod(F.xxhash64("_digest"), F.greatest(F.octet_length("_payload") - sample_bytes, F.lit(0)) + 1) + 1
    found = [bytes(r["p"]) for r in chosen.select(F.substr("_payload", start.cast("int"), F.lit(sample_bytes)).alias("p")).collect() if r["p"]]
    try:
        return zstandard.train_dictionary(size, sorted(found)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(sorted(found))[-size:]


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = _record_id(page_id, digest)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(quote(c) if c.isspace() else c for c in url.strip()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str = "") -> str:
    """A record id that carries the page id in its last 64 bits; without one, they come from the payload's digest."""
    kind = "00000000" if page_id is not None else _NO_PAGE
    h = f"{page_id % 2**64:016x}" if page_id is not None else base64.b32decode(digest)[:8].hex()
    return f"<urn:uuid:{kind}-0000-8000-{h[:4]}-{h[4:]}>"


def _page_of(record_id: str) -> int | None:
    if record_id.startswith(f"<urn:uuid:{_NO_PAGE}"):
        return None
    n = int(record_id.rstrip(">").replace("-", "")[-16:], 16)
    return n - 2**64 if n >= 2**63 else n


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 64_000_000, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", level: int = 6) -> None:
    """Write one record per row of ``pages`` to archives under ``path``, which must not exist.

    A null payload is written as an empty one, a null url without a target.
    A page without an id is always a response, and no other page refers to it. Rows that repeat an id and its payload become
    responses of their own, since the id is the one others would refer to.
    Archives hold about ``archive_bytes`` of payload, and other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("_id"), F.col(url_column).alias("_url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("_payload"))
    rows = rows.withColumn("_digest", F.sha1("_payload"))
    count, total = rows.agg(F.count("*"), F.sum(F.octet_length("_payload"))).first()
    dictionary = sample_dictionary(rows, count)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        for batch in batches:
            yield pd.DataFrame({"frame": [
                writer.compress(_record(None if i is None else int(i), url, bytes(p), base64.b32encode(bytes.fromhex(d)).decode(),
                                        None if first is None else int(first), date))
                for i, url, p, d, first in zip(batch["_id"], batch["_url"], batch["_payload"], batch["_digest"], batch["_first"])]})

    keys = ["_id", "_digest"]
    dealt = rows.repartition(int((total or 0) // archive_bytes) + 1, *keys)
    # As text, ids next to nulls keep all their digits in pandas.
    records = dealt.join(revisits(rows, min_revisit_bytes), keys, "left").withColumns({c: F.col(c).cast("string") for c in ("_id", "_first")})
    (records.mapInPandas(compress, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``.

    A revisit's length and digest are those of the full payload it stands
    for; its own payload is null. Digests of responses are computed from the
    bytes read and must match the stored ones.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                records: list[tuple] = []
                held = 0
                for record in _frames(content):
                    records.append(_parse(record))
                    held += len(record)
                    if held > 16_000_000:
                        yield pd.DataFrame(records, columns=_COLUMNS, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})
                        records, held = [], 0
                yield pd.DataFrame(records, columns=_COLUMNS, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(parse, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]


def _frames(content: bytes) -> Iterator[bytes]:
    """The records of one archive, each from its own frame."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic = struct.unpack_from("<I", content, at)[0]
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            length = struct.unpack_from("<I", content, at + 4)[0]
            if magic == DICTIONARY_MAGIC and length:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[at + 8 : at + 8 + length]))
            at += 8 + length
            continue
        one, window = reader.decompressobj(), 65_536
        parts = []
        while not one.eof:
            part = content[at : at + window]
            parts.append(one.decompress(part))
            at += len(part)
            if not part:
                raise ValueError("the archive ends within a record")
        at -= len(one.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its length or digest")
    return (_page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            None if refers_to is None else _page_of(refers_to), length, digest, None if refers_to else payload)
