"""News ingestion: landed feed responses to unique, validated articles.

Each response is the answer to one symbol's query in one poll; a poll is all
responses sharing ``fetched_at``. An article comes back in many polls and,
when it names several symbols, under each of them. Within a poll the first
copy of an id wins in configured symbol order, before validation; across
polls the first poll holding a valid kept copy stores the article, and later
revisions are ignored.

Payloads are parsed into VARIANT, so a field can be told absent (``""``),
explicit JSON null (NULL) or of the wrong JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import bounded_broadcast, spread
from tickframe.functions.text import parse_once, with_whole_json
from tickframe.functions.time import timestamp_from, utc_date
from tickframe.schemas import ARTICLES, MAX_CATEGORY_CHARS, MAX_SOURCE_CHARS

ARTICLE_COLUMNS = ["article_id", "symbol", "headline", "summary", "source", "url", "published_at",
                   "category", "raw_json"]
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_UNLISTED_RANK = 2**31 - 1


def _get(e: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(e, f"$.{name}", type_)


def _type_of(e: Column, name: str) -> Column:
    return F.schema_of_variant(_get(e, name))


def _published_at(e: Column) -> Column:
    """The element's epoch seconds as a time; NULL when absent, null or 0."""
    seconds = F.coalesce(_get(e, "datetime", "decimal(38,6)"), _get(e, "datetime", "string").try_cast(T.DecimalType(38, 6)))
    return F.when(seconds != 0, timestamp_from(seconds, 1_000_000))


def explode_responses(responses: DataFrame) -> DataFrame:
    """One row per article copy of every response whose payload is a JSON array.

    Keeps the parsed element (``_e``) for later steps next to the output
    columns: response_id, pos, symbol (queried), fetched_at, article_id
    (integer ids only), published_at (epoch seconds; NULL when absent, null
    or 0) and article_json.
    """
    parsed = with_whole_json(spread(responses, "payload", "response_id"), "payload", "_v")
    elements = F.try_variant_get("_v", "$", "array<variant>")
    exploded = parsed.select("response_id", "symbol", "fetched_at", F.posexplode(elements).alias("pos", "_e"))
    e = F.col("_e")
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "symbol", "fetched_at",
        F.when(_type_of(e, "id").isin(*_INTEGER_TYPES), _get(e, "id", "bigint")).alias("article_id"),
        _published_at(e).alias("published_at"),
        F.to_json(e).alias("article_json"),
        e,
    )


def news_explode(responses: DataFrame) -> DataFrame:
    return explode_responses(responses).drop("_e")


def in_fetch_range(copies: DataFrame, days: int = 2) -> DataFrame:
    """Copies published from ``days`` UTC days before the poll's date up to that date."""
    fetch_date = utc_date("fetched_at")
    pub_date = utc_date("published_at")
    return copies.where(F.col("published_at").isNotNull()
                        & pub_date.between(F.date_sub(fetch_date, days), fetch_date))


def with_symbol_rank(copies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Attach the queried symbol's configured rank; unlisted symbols rank after all listed ones."""
    ranks = bounded_broadcast(watchlist.select("symbol", "symbol_rank").where(F.col("symbol").isNotNull()))
    joined = copies.join(ranks, "symbol", "left")
    return joined.withColumn("_rank", F.coalesce(F.col("symbol_rank"), F.lit(_UNLISTED_RANK)))


def poll_order() -> Column:
    """Order of copies within a poll: symbol rank, then symbol, then response and position."""
    return F.struct("_rank", "symbol", "response_id", "pos")


def dedup_in_poll(ranked: DataFrame) -> DataFrame:
    """Per poll and id, the first copy in configured symbol order, before any validation."""
    with_id = ranked.where(F.col("article_id").isNotNull())
    first = with_id.groupBy("fetched_at", "article_id").agg(F.min(poll_order()).alias("_k"))
    return first.select("fetched_at", "article_id", "_k.response_id", "_k.pos", "_k.symbol")


def kept_copies(ranked: DataFrame) -> DataFrame:
    """The copies chosen by ``dedup_in_poll`` with all their columns."""
    kept = dedup_in_poll(ranked).select("response_id", "pos")
    return ranked.join(kept, ["response_id", "pos"], "left_semi")


def reject_reason(e: Column) -> Column:
    """First failed check of a kept copy, NULL when it can be stored."""
    headline_ok = (_type_of(e, "headline") == "STRING") & (_get(e, "headline", "string") != "")
    seconds = F.coalesce(_get(e, "datetime", "decimal(38,6)"),
                         _get(e, "datetime", "string").try_cast(T.DecimalType(38, 6)))
    source = _get(e, "source", "string")
    category = _get(e, "category", "string")
    return (
        F.when(~F.coalesce(headline_ok, F.lit(False)), F.lit("missing_headline"))
        .when(seconds.isNull() | (seconds == 0) | timestamp_from(seconds, 1_000_000).isNull(), F.lit("missing_datetime"))
        .when(F.coalesce(F.char_length(source) > MAX_SOURCE_CHARS, F.lit(False)), F.lit("source_too_long"))
        .when(F.coalesce(F.char_length(category) > MAX_CATEGORY_CHARS, F.lit(False)), F.lit("category_too_long"))
    )


def news_rejects(ranked: DataFrame) -> DataFrame:
    """Copies without an id, and kept copies that fail a check, each with one reason."""
    missing = ranked.where(F.col("article_id").isNull()).select(
        "response_id", "pos", "article_id", F.lit("missing_id").alias("reason"))
    refused = kept_copies(ranked).withColumn("reason", reject_reason(F.col("_e"))) \
        .where(F.col("reason").isNotNull()).select("response_id", "pos", "article_id", "reason")
    return missing.unionByName(refused)


def _text_field(e: Column, name: str) -> Column:
    """Absent gives "", explicit JSON null gives NULL, anything else its text."""
    raw = _get(e, name)
    return F.when(raw.isNull(), F.lit("")).when(F.is_variant_null(raw), F.lit(None).cast("string")) \
        .otherwise(_get(e, name, "string"))


def _typed_fields(e: Column) -> list[Column]:
    """The element's fields as columns of the article table."""
    texts = [_text_field(e, name).alias(name) for name in ("summary", "source", "url")]
    return [_get(e, "headline", "string").alias("headline"), *texts, _published_at(e).alias("published_at"), _text_field(e, "category").alias("category")]


def normalize(ranked: DataFrame) -> DataFrame:
    """Typed article rows from the valid kept copies of each poll.

    Keeps ``_rank``, ``response_id`` and ``pos`` for ordering across polls.
    """
    valid = kept_copies(ranked).where(reject_reason(F.col("_e")).isNull())
    e = F.col("_e")
    return valid.select(
        "fetched_at", "article_id", "symbol",
        *_typed_fields(e),
        F.col("article_json").alias("raw_json"),
        "_rank", "response_id", "pos",
    )


def news_normalize(ranked: DataFrame) -> DataFrame:
    return normalize(ranked).select("fetched_at", *ARTICLE_COLUMNS)


def first_valid_copies(normalized: DataFrame) -> DataFrame:
    """Per article id, the row of the earliest poll holding a valid kept copy."""
    order = F.struct("fetched_at", "_rank", "response_id", "pos")
    row = F.struct(*ARTICLE_COLUMNS)
    return normalized.groupBy("article_id").agg(F.min_by(row, order).alias("_r")).select("_r.*")


def new_articles(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """First valid copies whose id is not stored yet; later revisions are ignored."""
    firsts = first_valid_copies(normalized)
    return firsts.join(stored.select("article_id"), "article_id", "left_anti").select(*ARTICLE_COLUMNS)


def archive_rows(normalized: DataFrame) -> DataFrame:
    """Archive rows: per fetch date, queried symbol and id, the latest copy, with ``_symbol`` added."""
    dated = normalized.withColumn("fetch_date", utc_date("fetched_at"))
    latest = dated.groupBy("fetch_date", "symbol", "article_id").agg(
        F.max_by(F.struct("fetched_at", "raw_json"), F.struct("fetched_at", "_rank", "response_id", "pos")).alias("_l"))
    latest = latest.withColumn("_tag", F.to_json(F.struct(F.col("symbol").alias("_symbol"))))
    # An element may come with a _symbol of its own, which the queried one replaces.
    fields = F.try_variant_get(F.try_parse_json("_l.raw_json"), "$", "map<string,variant>")
    element = F.when(F.col("_l.raw_json").contains('"_symbol"'), F.to_json(F.map_filter(fields, lambda k, _: k != "_symbol")))
    latest = latest.withColumn("_element", F.coalesce(element, F.col("_l.raw_json")))
    merged = F.when(F.col("_element") == "{}", F.col("_tag")).otherwise(
        F.expr("concat(substring(_tag, 1, length(_tag) - 1), ',', substring(_element, 2))"))
    return latest.select("fetch_date", "symbol", "article_id", F.col("_l.fetched_at").alias("fetched_at"),
                         merged.alias("article_json"))


def articles_from_archive(archive: DataFrame) -> DataFrame:
    """The article table that the JSON archive stands for: each id's earliest archived copy, typed again.

    ``ingested_at`` is when that copy was fetched. The archive keeps a day's
    last copy for each symbol, so an article revised on its first day comes
    back revised.
    """
    copy = F.struct("fetched_at", "symbol", "article_json")
    first = archive.groupBy("article_id").agg(F.min(copy).alias("_c")).select("article_id", "_c.*")
    e = F.col("_e")
    # The queried symbol comes first in the text; without it, the element is as received.
    tag = F.length(F.to_json(F.struct(_get(e, "_symbol", "string").alias("_symbol"))))
    received = F.when(F.length("article_json") == tag, F.lit("{}")).otherwise(F.concat(F.lit("{"), F.substr("article_json", tag + 1)))
    return parse_once(first, "_e", F.try_parse_json("article_json")).select(
        "article_id", _get(e, "_symbol", "string").alias("symbol"), *_typed_fields(e), received.alias("raw_json"), F.col("fetched_at").alias("ingested_at"))


def one_sided_articles(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Articles whose id only the archive (``side`` archived) or only the store (stored) holds, with their values."""
    def missing(own: DataFrame, other: DataFrame, side: str) -> DataFrame:
        return own.join(other.select("article_id"), "article_id", "left_anti").select(F.lit(side).alias("side"), *ARTICLES.names)

    return missing(archived, stored, "archived").unionByName(missing(stored, archived, "stored"))


def article_revisions(normalized: DataFrame) -> DataFrame:
    """Articles whose (headline, summary) changed between copies, with first and last version."""
    order = F.struct("fetched_at", "_rank", "response_id", "pos")
    versions = normalized.groupBy("article_id", "headline", "summary").agg(
        F.min(order).alias("_vfirst"), F.max(order).alias("_vlast"))
    per_article = versions.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("headline", "_vfirst").alias("first_headline"),
        F.max_by("headline", "_vlast").alias("last_headline"),
        F.min("_vfirst").alias("_first"),
        F.max_by("_vfirst", "_vlast").alias("_last_version_first"),
    )
    return per_article.where(F.col("versions") >= 2).select(
        "article_id", "versions", "first_headline", "last_headline",
        F.col("_first.fetched_at").alias("first_seen"), F.col("_last_version_first.fetched_at").alias("last_changed"))


def feed_duplicate_rate(responses: DataFrame) -> DataFrame:
    """Per poll: responses, error responses, copies, distinct ids and ids first seen in that poll."""
    parsed = with_whole_json(responses.select("fetched_at", "payload"), "payload", "_v")
    is_array = F.coalesce(F.schema_of_variant("_v").startswith("ARRAY"), F.lit(False))
    per_poll = parsed.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~is_array, 1)).alias("error_responses"))
    copies = news_explode(responses)
    per_poll_copies = copies.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("article_id").alias("distinct_ids"))
    first_seen = copies.where(F.col("article_id").isNotNull()).groupBy("article_id") \
        .agg(F.min("fetched_at").alias("fetched_at")).groupBy("fetched_at").agg(F.count(F.lit(1)).alias("new_ids"))
    out = per_poll.join(per_poll_copies, "fetched_at", "left").join(first_seen, "fetched_at", "left") \
        .fillna(0, ["copies", "distinct_ids", "new_ids"])
    return out.select("fetched_at", "responses", "error_responses", F.col("copies").cast("long").alias("copies"),
                      F.col("distinct_ids").cast("long").alias("distinct_ids"),
                      F.col("new_ids").cast("long").alias("new_ids"))


def news_ingest_counts(ranked: DataFrame, stored: DataFrame) -> DataFrame:
    """Per poll: copies, no id, in-poll duplicates, refused, inserted and already-stored skips."""
    kept = kept_copies(ranked).withColumn("reason", reject_reason(F.col("_e")))
    per_poll = ranked.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count(F.when(F.col("article_id").isNull(), 1)).alias("missing_id"))
    kept_counts = kept.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("_kept"), F.count("reason").alias("rejected"))
    first_poll = kept.where(F.col("reason").isNull()).groupBy("article_id").agg(F.min("fetched_at").alias("fetched_at"))
    inserted = first_poll.join(stored.select("article_id"), "article_id", "left_anti") \
        .groupBy("fetched_at").agg(F.count(F.lit(1)).alias("inserted"))
    out = per_poll.join(kept_counts, "fetched_at", "left").join(inserted, "fetched_at", "left") \
        .fillna(0, ["_kept", "rejected", "inserted"])
    return out.select(
        "fetched_at", "copies", "missing_id",
        (F.col("copies") - F.col("missing_id") - F.col("_kept")).cast("long").alias("in_poll_duplicates"),
        F.col("rejected").cast("long").alias("rejected"),
        F.col("inserted").cast("long").alias("inserted"),
        (F.col("_kept") - F.col("rejected") - F.col("inserted")).cast("long").alias("skipped"),
    )
