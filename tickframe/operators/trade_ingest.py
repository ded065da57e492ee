"""Trade ingestion: landed stream frames to validated, deduplicated trades.

A frame is one JSON message. Only objects whose ``type`` is exactly
``"trade"`` carry trades, one per element of their ``data`` array. Payloads
are parsed once into Spark's VARIANT type, which keeps each field's JSON type
(so a numeric string and a number can be told apart) and renders numbers in
plain notation.

Arrival order is data, not row order: ``(received_at, frame_seq, pos)``
decides which copy of a repeated trade wins, so results do not depend on how
Spark splits or orders the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import spread
from tickframe.functions.text import marked_numbers, with_whole_json
from tickframe.functions.time import timestamp_from, utc_date
from tickframe.schemas import MAX_SYMBOL_CHARS, PRICE, VOLUME

TRADE_KEY = ["symbol", "trade_timestamp", "price", "volume"]
# Column order of the stored trade table.
TRADE_COLUMNS = ["symbol", "price", "volume", "trade_timestamp"]

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

REJECT_ORDER = [
    "missing_symbol", "missing_price", "missing_volume", "missing_timestamp", "bad_price",
    "bad_volume", "symbol_too_long", "price_out_of_range", "volume_out_of_range",
]


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _json_type(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _field_text(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "string")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Frames with their parsed payload: ``_v`` (NULL when not JSON), ``_is_object``, ``_type``."""
    frames = with_whole_json(spread(frames, "payload", "frame_seq"), "payload", "_v")
    # A payload that parses and opens with a brace is an object; this avoids deriving its full schema.
    is_object = F.col("_v").isNotNull() & F.col("payload").rlike(r"^[ \t\r\n]*\{")
    return frames.withColumns({
        "_is_object": F.coalesce(is_object, F.lit(False)),
        "_type": F.try_variant_get(F.col("_v"), "$.type", "string"),
    })


def trade_elements(frames: DataFrame, as_written: bool = False, keep_unparsed: bool = False) -> DataFrame:
    """One row per element of every trade frame's ``data`` array, with its raw fields.

    ``s``, ``p``, ``v``, ``t`` are the values as text (NULL when absent or
    JSON null); ``c`` is the list when it is an array of strings. Numbers are
    in plain notation, or with ``as_written`` exactly as in the payload, which
    takes a second parse. With ``keep_unparsed``, a frame that is no JSON
    object gives one row without fields at ``pos`` -1.
    """
    parsed = parse_frames(frames)
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    has_elements = F.col("_is_object") & (F.col("_type") == "trade") & (F.size(data) > 0)
    parsed = parsed.where(F.coalesce(has_elements, F.lit(False)) | ~F.col("_is_object") if keep_unparsed else has_elements)
    e = F.col("_e")
    text = lambda name: _field_text(e, name)
    if as_written:
        written = F.try_variant_get(F.try_parse_json(marked_numbers("payload")), "$.data", "array<variant>")
        both = parsed.select("frame_seq", "received_at", F.posexplode(F.arrays_zip(data.alias("_e"), written.alias("_w"))).alias("pos", "_both"))
        exploded = both.select("frame_seq", "received_at", "pos", "_both._e", "_both._w")
        text = lambda name: F.when(_is_number(F.try_variant_get(e, f"$.{name}", "variant")),
                                   F.substr(_field_text(F.col("_w"), name), F.lit(2))).otherwise(_field_text(e, name))
    elif keep_unparsed:
        exploded = parsed.select("frame_seq", "received_at", F.posexplode_outer(F.when(F.col("_is_object"), data)).alias("pos", "_e")) \
            .withColumn("pos", F.coalesce("pos", F.lit(-1)))
    else:
        exploded = parsed.select("frame_seq", "received_at", F.posexplode(data).alias("pos", "_e"))
    c_items = F.try_variant_get(e, "$.c", "array<variant>")
    c_any = F.try_variant_get(e, "$.c", "array<string>")
    all_strings = F.forall(c_items, lambda x: F.schema_of_variant(x) == "STRING")
    return exploded.select(
        "frame_seq", F.col("pos").cast("int").alias("pos"), "received_at",
        text("s").alias("s"), text("p").alias("p"), text("v").alias("v"), text("t").alias("t"),
        F.when(c_items.isNotNull() & all_strings, c_any).alias("c"),
        F.coalesce(_is_number(F.try_variant_get(e, "$.p", "variant")), F.lit(False)).alias("_p_num"),
        F.coalesce(_is_number(F.try_variant_get(e, "$.v", "variant")), F.lit(False)).alias("_v_num"),
        F.when(c_items.isNotNull(), c_any).alias("_c_any"),
    )


def _numeric(text: Column, is_number: Column) -> Column:
    return is_number | F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def checked_elements(elements: DataFrame) -> DataFrame:
    """Elements with their first failed check as ``reason`` (NULL when valid) and normalized fields."""
    t_num = F.col("t").try_cast(T.DecimalType(38, 6))
    price = F.col("p").try_cast(PRICE)
    volume = F.col("v").try_cast(VOLUME)
    time = timestamp_from(t_num, 1000)
    reason = (
        F.when(F.col("pos") < 0, F.lit("bad_json"))
        .when(F.col("s").isNull() | (F.col("s") == ""), F.lit("missing_symbol"))
        .when(F.col("p").isNull(), F.lit("missing_price"))
        .when(F.col("v").isNull(), F.lit("missing_volume"))
        .when(t_num.isNull() | (t_num == 0) | time.isNull(), F.lit("missing_timestamp"))
        .when(~_numeric(F.col("p"), F.col("_p_num")), F.lit("bad_price"))
        .when(~_numeric(F.col("v"), F.col("_v_num")), F.lit("bad_volume"))
        .when(F.length("s") > MAX_SYMBOL_CHARS, F.lit("symbol_too_long"))
        .when(price.isNull(), F.lit("price_out_of_range"))
        .when(volume.isNull(), F.lit("volume_out_of_range"))
    )
    return elements.withColumns({
        "reason": reason,
        "symbol": F.col("s"),
        "price": price,
        "volume": volume,
        "trade_timestamp": time,
        "conditions": F.coalesce(F.col("_c_any"), F.array().cast(T.ArrayType(T.StringType()))),
    })


def trade_rejects(frames: DataFrame) -> DataFrame:
    """Unparsable frames (pos -1, ``bad_json``) and refused trade elements, one reason each."""
    return checked_elements(trade_elements(frames, keep_unparsed=True)).where(F.col("reason").isNotNull()).select(
        "frame_seq", "pos", "received_at", "reason")


def valid_trades(frames: DataFrame) -> DataFrame:
    """Every valid, normalized trade element with its arrival order, not deduplicated."""
    return checked_elements(trade_elements(frames)).where(F.col("reason").isNull()).select(
        *TRADE_KEY, "conditions", "frame_seq", "pos", "received_at")


def arrival_order() -> Column:
    return F.struct("received_at", "frame_seq", "pos")


def dedup_trades(valid: DataFrame) -> DataFrame:
    """One trade per key; the first arrival by (received_at, frame_seq, pos) wins.

    ``min_by`` is a partial aggregate, so repeated keys are combined on the map
    side before the shuffle.
    """
    winner = F.min_by(F.struct("conditions", "frame_seq", "pos"), arrival_order())
    return valid.groupBy(*TRADE_KEY).agg(winner.alias("_w")).select(
        *TRADE_COLUMNS, "_w.conditions", "_w.frame_seq", "_w.pos")


def time_bounded(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored trades restricted to the candidates' time range (the key includes the time).

    The bounds come from one small aggregate and become literal filters that
    the Parquet scan pushes down, so only row groups in range are read.
    """
    if candidates.isStreaming:
        return existing
    us = F.unix_micros("trade_timestamp")
    b = candidates.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    if b["lo"] is None:
        return existing.limit(0)
    return existing.where(F.col("trade_timestamp").between(F.timestamp_micros(F.lit(b["lo"])),
                                                           F.timestamp_micros(F.lit(b["hi"]))))


def new_trades(deduped: DataFrame, existing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deduplicated trades whose key is not stored yet; stored rows win whatever their conditions.

    ``keep`` names extra columns of ``deduped`` to carry along.
    """
    stored = time_bounded(existing, deduped).select(*TRADE_KEY)
    return deduped.join(stored, TRADE_KEY, "left_anti").select(*TRADE_COLUMNS, "conditions", *(keep or []))


def archive_rows(checked: DataFrame) -> DataFrame:
    """Archive rows of the checked elements that hold all fields and proper numbers, storable or not.

    Prices and volumes are kept as doubles for analysis and as text, which
    holds every digit, for rebuilding the stored trades.
    """
    archived = F.col("reason").isNull() | F.col("reason").isin("symbol_too_long", "price_out_of_range", "volume_out_of_range")
    return checked.where(archived).select(
        utc_date("received_at").alias("ingest_date"), "frame_seq", "pos", "received_at", "symbol",
        F.col("p").try_cast("double").alias("price"), F.col("v").try_cast("double").alias("volume"),
        "trade_timestamp", "conditions", F.col("p").alias("price_text"), F.col("v").alias("volume_text"))


def trade_archive(frames: DataFrame) -> DataFrame:
    """Archive rows of all frames, not deduplicated."""
    return archive_rows(checked_elements(trade_elements(frames)))


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Per trade key, the arrival of its first copy."""
    return valid.groupBy(*TRADE_KEY).agg(F.min(arrival_order()).alias("_first"))


def ingest_counts(frames: DataFrame, existing: DataFrame) -> DataFrame:
    """Received, refused, inserted and duplicate element counts per one-minute batch of arrival.

    Inserted elements are first arrivals of keys not stored before. Counting
    first arrivals per minute needs no join back to the elements: each key
    contributes one row, keyed by the minute of its first copy.
    """
    checked = checked_elements(trade_elements(frames)).withColumn(
        "batch_start", F.date_trunc("minute", "received_at"))
    per_minute = checked.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.col("reason")).alias("rejected"),
    )
    valid = checked.where(F.col("reason").isNull()).select(*TRADE_KEY, "frame_seq", "pos", "received_at")
    firsts = first_arrivals(valid)
    stored = time_bounded(existing, firsts).select(*TRADE_KEY)
    inserted = firsts.join(stored, TRADE_KEY, "left_anti").groupBy(
        F.date_trunc("minute", "_first.received_at").alias("batch_start")).agg(F.count(F.lit(1)).alias("inserted"))
    out = per_minute.join(inserted, "batch_start", "left").fillna(0, ["inserted"])
    return out.select(
        "batch_start", "received", "rejected", F.col("inserted").cast("long").alias("inserted"),
        (F.col("received") - F.col("rejected") - F.col("inserted")).cast("long").alias("duplicates"))


def frame_replay_report(frames: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: frames, pings, byte-identical replays, repeated trade keys, bad frames.

    A replay is a frame whose payload arrived before; per hour that is the
    frame count minus the payloads first seen in that hour. Heartbeats share
    one payload, so the first arrival per payload is found with a partial
    aggregate (map-side combined) instead of a window over a hot group.
    """
    parsed = parse_frames(frames).withColumn("hour", F.date_trunc("hour", "received_at"))
    per_hour = parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("_is_object") & (F.col("_type") == "ping"), 1)).alias("pings"),
        F.count(F.when(F.col("_v").isNull(), 1)).alias("bad_frames"),
    )
    first_payload = frames.groupBy("payload").agg(F.min(F.struct("received_at", "frame_seq")).alias("_f")) \
        .groupBy(F.date_trunc("hour", "_f.received_at").alias("hour")).agg(F.count(F.lit(1)).alias("_firsts"))
    # Valid copies per (key, hour) once; both per-hour counts derive from that one aggregate.
    per_key_hour = valid_trades(frames).withColumn("hour", F.date_trunc("hour", "received_at")) \
        .groupBy(*TRADE_KEY, "hour").agg(F.count(F.lit(1)).alias("_n"), F.min(arrival_order()).alias("_first"))
    valid_per_hour = per_key_hour.groupBy("hour").agg(F.sum("_n").alias("_valid"))
    first_keys = per_key_hour.groupBy(*TRADE_KEY).agg(F.min("_first").alias("_first")).groupBy(
        F.date_trunc("hour", "_first.received_at").alias("hour")).agg(F.count(F.lit(1)).alias("_first_keys"))
    out = per_hour.join(first_payload, "hour", "left").join(valid_per_hour, "hour", "left") \
        .join(first_keys, "hour", "left").fillna(0, ["_firsts", "_valid", "_first_keys"])
    return out.select(
        "hour", "frames", "pings",
        (F.col("frames") - F.col("_firsts")).cast("long").alias("replayed"),
        (F.col("_valid") - F.col("_first_keys")).cast("long").alias("duplicate_elements"),
        "bad_frames",
    )


def conflicting_trade_copies(valid: DataFrame) -> DataFrame:
    """Keys delivered more than once with different condition lists, and the list that was stored."""
    g = valid.groupBy(*TRADE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("conditions").alias("variants"),
        F.min_by("conditions", arrival_order()).alias("stored_conditions"),
    )
    return g.where(F.col("variants") >= 2).select(
        "symbol", "trade_timestamp", "price", "volume", "copies", "variants", "stored_conditions")


def tracked_symbol_trades(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stored trades of watchlist symbols only.

    The watchlist is a configured list of tracked names; after a size check it
    is broadcast, so the trades are filtered where they are read.
    """
    from tickframe.operators.filters import for_symbols

    return for_symbols(trades, watchlist).select(*trades.columns)


def one_sided_trades(landings: DataFrame, stored: DataFrame) -> DataFrame:
    """Trades that only the landed files or only the stored table holds, on the days the files cover.

    Both sides meet in one grouping by the trade's key, which also removes
    repeats, so no busy symbol or day gathers in one place.
    """
    days = [r[0] for r in landings.select(utc_date("trade_timestamp").alias("d")).distinct().orderBy("d").collect()]  # calendar days
    if days:
        covered = F.col("trade_timestamp").between(F.lit(days[0]).cast("timestamp"), F.date_add(F.lit(days[-1]), 1).cast("timestamp"))
        stored = stored.where(covered & utc_date("trade_timestamp").isin(days))
    else:
        stored = stored.limit(0)
    both = landings.select(*TRADE_KEY, F.lit("landed").alias("side")).union(stored.select(*TRADE_KEY, F.lit("stored")))
    sides = both.groupBy(*TRADE_KEY).agg(F.min("side").alias("side"), F.max("side").alias("_other"))
    return sides.where(F.col("side") == F.col("_other")).select("side", *TRADE_KEY)


def lost_trades(landings: DataFrame, differences: DataFrame) -> DataFrame:
    """The landed trades that ``differences`` finds missing from the store, once each, as they first landed."""
    missing = differences.where("side = 'landed'").select(*TRADE_KEY)
    first = F.min_by(F.struct("conditions", F.col("landed_at").alias("ingested_at")), F.struct("landed_at", "landing_id"))
    found = landings.join(missing, TRADE_KEY, "left_semi").groupBy(*TRADE_KEY).agg(first.alias("_f"))
    return found.select(*TRADE_COLUMNS, "_f.conditions", "_f.ingested_at")
