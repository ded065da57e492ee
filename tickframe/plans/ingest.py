"""Ingestion jobs: landed trade frames and news responses into the stored tables.

The stored tables given as input are read-only; rows a job inserts go to a
table folder of its own under the shared checkpoint folder, and the stored
table a job returns is the given one plus that folder. A rerun reads both,
so inserting is idempotent: keys already present add nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import shuffles_for
from tickframe.functions.time import instant_lit, utc_date
from tickframe.operators import news_ingest as N
from tickframe.operators import trade_ingest as TI
from tickframe.schemas import ARTICLES, NEWS_ARCHIVE, TRADES
from tickframe.session import checkpoint_dir, prepare, scratch_path
from tickframe.sources.sinks import overwrite_partitions, path_exists, read_written
from tickframe.sources.tables import read_news_responses, read_table, table_path


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "trade_frames")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "news_responses")


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.with_symbol_rank(N.explode_responses(_responses(spark, tables_dir)),
                              read_table(spark, tables_dir, "watchlist"))


def _now() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------- trade side


# Frames per archive block: rewrites of the same frames replace rows within their block.
ARCHIVE_BLOCK_FRAMES = 65536


def archive_trades(spark: SparkSession, archived: DataFrame, path: str) -> None:
    """Merge archive rows into the Parquet archive, partitioned by ingest date and frame-sequence block.

    Rows are identified by (frame_seq, pos): the (ingest_date, block)
    partitions the new rows touch are read, rows being replaced are dropped,
    and the merged partitions are written back with dynamic partition
    overwrite, so archiving the same frames twice (a retried batch, a rerun)
    never duplicates them. A block holds a bounded number of frames, which
    bounds the rewrite per run.
    """
    rows = archived.withColumn("seq_block", F.floor(F.col("frame_seq") / F.lit(ARCHIVE_BLOCK_FRAMES)).cast("long"))
    merged = rows
    if path_exists(spark, path):
        touched = [(r[0], r[1]) for r in rows.select("ingest_date", "seq_block").distinct().collect()]
        if not touched:
            return
        cond = None
        for day, block in touched:
            c = (F.col("ingest_date") == F.lit(day)) & (F.col("seq_block") == F.lit(block))
            cond = c if cond is None else cond | c
        old = spark.read.schema(rows.schema).parquet(path).where(cond)
        kept = old.join(rows.select("frame_seq", "pos"), ["frame_seq", "pos"], "left_anti")
        merged = kept.unionByName(rows).checkpoint()
    overwrite_partitions(merged, path, ["ingest_date", "seq_block"])


# Stored trades as kept by the ingestion jobs: the table's columns plus each row's arrival order, by trade day and batch.
TRADE_STORE = T.StructType(list(TRADES.fields) + [
    T.StructField("received_at", T.TimestampType()), T.StructField("frame_seq", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])


def ingest_trade_frames(spark: SparkSession, frames: DataFrame, stored: DataFrame, store_path: str,
                        archive_path: str, quarantine_path: str, batch_label: str, run_time: datetime) -> DataFrame:
    """One ingestion run over a set of frames; returns the rows it inserted.

    Refused elements go to the quarantine, every parsed element to the archive
    (not deduplicated), and the first arrival of each unseen key to the store
    at ``store_path``, which keeps each row's arrival order and is written per
    trade day and batch with partition overwrite, so a retried batch replaces
    its own rows, and only days with trades in the batch are read again.
    ``stored`` is the given stored table the store extends; rows of earlier
    batches are read from the store itself. When a batch brings an earlier-arriving copy
    of a key that an earlier batch of this store inserted, that row is
    rewritten in place with the earlier copy's conditions. A one-row report
    of received, refused, inserted and duplicate elements is written next to
    the store (``<store>_counts``). The decoded elements are persisted once,
    since all outputs read them; a lost block is recomputed from the frames.
    The settings of ``spark`` hold for every step, so it is the session of ``frames``.
    """
    elements = TI.checked_elements(TI.trade_elements(frames, keep_unparsed=True)).persist()
    with shuffles_for(spark, elements.count() + stored.count() + read_written(spark, store_path, TRADE_STORE).count()):
        new = _store_elements(spark, elements, stored, store_path, archive_path, quarantine_path, batch_label, run_time)
    elements.unpersist()
    return new.select(*TRADES.fieldNames())


def _store_elements(spark: SparkSession, elements: DataFrame, stored: DataFrame, store_path: str,
                    archive_path: str, quarantine_path: str, batch_label: str, run_time: datetime) -> DataFrame:
    """The writes of ``ingest_trade_frames`` for its checked elements; returns the inserted rows as stored."""
    refused = elements.where(F.col("reason").isNotNull()).select("frame_seq", "pos", "received_at", "reason")
    _write_batch_partition(spark, refused, quarantine_path, batch_label)
    archive_trades(spark, TI.archive_rows(elements), archive_path)
    valid = elements.where(F.col("reason").isNull()).select(
        *TI.TRADE_KEY, "conditions", "frame_seq", "pos", "received_at")
    first = valid.groupBy(*TI.TRADE_KEY).agg(
        F.min_by(F.struct("conditions", "received_at", "frame_seq", "pos"), TI.arrival_order()).alias("_w")) \
        .select(*TI.TRADE_KEY, "_w.*", utc_date("trade_timestamp").alias("day")).checkpoint()
    days = [r[0] for r in first.select("day").distinct().collect()]  # calendar days with trades in this batch
    own_trades = lambda: read_written(spark, store_path, TRADE_STORE).where((F.col("batch") != batch_label) & F.col("day").isin(days))
    own = own_trades()
    if path_exists(spark, store_path) and _correct_earlier_arrivals(first, own, store_path):
        own = own_trades()  # the rewrite replaced files of earlier batches; list them again
    new = TI.new_trades(first, stored.select(*TI.TRADE_KEY).unionByName(own.select(*TI.TRADE_KEY)), keep=["received_at", "frame_seq", "pos", "day"])
    new = new.withColumn("ingested_at", instant_lit(run_time)).withColumn("batch", F.lit(batch_label)).select(*TRADE_STORE.fieldNames())
    written = Observation()
    overwrite_partitions(new.observe(written, F.count(F.lit(1)).alias("rows")), store_path, ["day", "batch"])
    inserted = written.get["rows"]
    counts = elements.where("pos >= 0").agg(F.count(F.lit(1)).alias("received"), F.count("reason").alias("rejected")).select(
        instant_lit(run_time).alias("run_at"), "received", "rejected", F.lit(inserted).cast("long").alias("inserted"),
        (F.col("received") - F.col("rejected") - F.lit(inserted)).cast("long").alias("duplicates"))
    _write_batch_partition(spark, counts, f"{store_path}_counts", batch_label)
    return new


def _correct_earlier_arrivals(first: DataFrame, own: DataFrame, store_path: str) -> bool:
    """Rewrite, in their own partitions, stored rows for which ``first`` holds an earlier copy.

    Returns whether anything was rewritten.
    """
    key = TI.TRADE_KEY
    earlier = own.alias("o").join(first.alias("f"), key).where(
        F.struct("f.received_at", "f.frame_seq", "f.pos") < F.struct("o.received_at", "o.frame_seq", "o.pos")) \
        .select(*[F.col(f"o.{k}").alias(k) for k in key], "o.day", "o.batch",
                F.col("f.conditions").alias("_c"), F.col("f.received_at").alias("_r"),
                F.col("f.frame_seq").alias("_s"), F.col("f.pos").alias("_p")).checkpoint()
    if earlier.isEmpty():
        return False
    touched = own.join(earlier.select("day", "batch").distinct(), ["day", "batch"], "left_semi")
    rows = touched.join(earlier.drop("day", "batch"), key, "left")
    fixed = rows.select(
        *TI.TRADE_COLUMNS, F.coalesce("_c", "conditions").alias("conditions"), "ingested_at",
        F.coalesce("_r", "received_at").alias("received_at"), F.coalesce("_s", "frame_seq").alias("frame_seq"),
        F.coalesce("_p", "pos").alias("pos"), "day", "batch").checkpoint()
    overwrite_partitions(fixed, store_path, ["day", "batch"])
    return True


def _write_batch_partition(spark: SparkSession, df: DataFrame, path: str, batch_label: str) -> None:
    overwrite_partitions(df.withColumn("batch", F.lit(batch_label)), path, ["batch"])


def trade_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades after ingesting every landed frame once."""
    prepare(spark)
    checkpoint_dir(spark)
    out = scratch_path(spark, "trade_ingest")
    base = read_table(spark, tables_dir, "trade_ticks")
    ingest_trade_frames(spark, _frames(spark, tables_dir), base, f"{out}/trades", f"{out}/archive",
                        f"{out}/quarantine", "batch", _now())
    return base.unionByName(read_written(spark, f"{out}/trades", TRADES))


def trade_frame_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.trade_elements(_frames(spark, tables_dir), as_written=True).select(
        "frame_seq", "pos", "received_at", "s", "p", "v", "t", "c")


def trade_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.trade_rejects(_frames(spark, tables_dir))


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.dedup_trades(TI.valid_trades(_frames(spark, tables_dir)))


def append_new_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New trades from the frames, appended to a stored-trade table folder and returned."""
    prepare(spark)
    new = TI.new_trades(TI.dedup_trades(TI.valid_trades(_frames(spark, tables_dir))),
                        read_table(spark, tables_dir, "trade_ticks"))
    path = scratch_path(spark, "appended_trades")
    new.withColumn("ingested_at", instant_lit(_now())).write.mode("append").parquet(path)
    return read_written(spark, path, TRADES).select(*TI.TRADE_COLUMNS, "conditions")


def repair_trade_store(spark: SparkSession, landings: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Append the landed trades missing from ``stored`` and from the additions at ``path``; returns all differences found.

    ``path`` holds the additions of earlier repairs, so a repeated run, also
    one after a failed write, adds only what is still missing.
    """
    whole = stored.select(*TRADES.fieldNames()).unionByName(read_written(spark, path, TRADES))
    differences = TI.one_sided_trades(landings, whole).checkpoint()
    TI.lost_trades(landings, differences).write.mode("append").parquet(path)
    return differences


def trade_store_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that only the landed files or only the store holds; those lost from the store are added to it."""
    prepare(spark)
    path = scratch_path(spark, "recovered_trades")
    return repair_trade_store(spark, read_table(spark, tables_dir, "trade_landings"), read_table(spark, tables_dir, "trade_ticks"), path)


def trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade archive, written as Parquet by ingest date and read back."""
    prepare(spark)
    rows = TI.trade_archive(_frames(spark, tables_dir))
    path = scratch_path(spark, "trade_archive")
    archive_trades(spark, rows, path)
    return spark.read.parquet(path).select(*rows.columns).drop("price_text", "volume_text")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.ingest_counts(_frames(spark, tables_dir), read_table(spark, tables_dir, "trade_ticks"))


def tracked_symbol_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.tracked_symbol_trades(read_table(prepare(spark), tables_dir, "trade_ticks"),
                                    read_table(spark, tables_dir, "watchlist"))


def frame_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.frame_replay_report(_frames(spark, tables_dir))


def conflicting_trade_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.conflicting_trade_copies(TI.valid_trades(_frames(spark, tables_dir)))


# ----------------------------------------------------------------- news side


def read_news_archive(spark: SparkSession, path: str) -> DataFrame:
    """The JSON archive at ``path`` as rows."""
    return spark.read.schema(NEWS_ARCHIVE).json(path).select(*NEWS_ARCHIVE.names).where("article_json is not null")


def archive_news(spark: SparkSession, rows: DataFrame, path: str, judged: DataFrame | None = None) -> None:
    """Merge archive rows into the JSON archive by (fetch_date, symbol, article_id).

    Only the (fetch_date, symbol) partitions the new rows touch are rewritten;
    their earlier copies of other ids are carried over. ``judged`` names pairs
    of (fetch_date, article_id) for which ``rows`` holds everything there is:
    other archived copies of them are outdated and lose their JSON, which
    takes them out of the archive. The merged rows are checkpointed before the
    overwrite, since they are read from the same place.
    """
    keys = ["fetch_date", "symbol", "article_id"]
    merged = rows
    if path_exists(spark, path):
        dated = rows.select("fetch_date") if judged is None else judged.select("fetch_date")
        dates = [r[0] for r in dated.distinct().collect()]  # days of the polls at hand
        old = spark.read.schema(NEWS_ARCHIVE).json(path).where(F.col("fetch_date").isin(dates)).select(*NEWS_ARCHIVE.names)
        if judged is not None:
            outdated = old.join(judged, ["fetch_date", "article_id"], "left_semi").join(rows.select(*keys), keys, "left_anti")
            rows = rows.unionByName(outdated.withColumn("article_json", F.lit(None).cast("string")))
        touched = rows.select("fetch_date", "symbol").distinct()
        kept = old.join(touched, ["fetch_date", "symbol"], "left_semi").join(rows.select(*keys), keys, "left_anti")
        merged = kept.unionByName(rows.select(*kept.columns)).checkpoint()
    # One writer per (fetch date, symbol): a poll's articles per symbol are few, so this avoids many tiny files.
    overwrite_partitions(merged.repartition("fetch_date", "symbol"), path, ["fetch_date", "symbol"], "json")


def ingest_news_responses(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, stored: DataFrame,
                          store_path: str, archive_path: str, quarantine_path: str, batch_label: str,
                          run_time: datetime) -> DataFrame:
    """One ingestion run over whole polls of responses; returns the articles it inserted."""
    ranked = N.with_symbol_rank(N.explode_responses(responses), watchlist).persist()
    _write_batch_partition(spark, N.news_rejects(ranked), quarantine_path, batch_label)
    normalized = N.normalize(ranked).persist()
    archive_news(spark, N.archive_rows(normalized), archive_path)
    new = N.new_articles(normalized, stored).withColumn("ingested_at", instant_lit(run_time))
    new.write.mode("append").parquet(store_path)
    normalized.unpersist()
    ranked.unpersist()
    return new


def news_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles after ingesting every landed response once."""
    prepare(spark)
    checkpoint_dir(spark)
    out = scratch_path(spark, "news_ingest")
    base = read_table(spark, tables_dir, "news_articles")
    stored = base.unionByName(read_written(spark, f"{out}/articles", ARTICLES))
    ingest_news_responses(spark, read_news_responses(spark, table_path(tables_dir, "news_responses")),
                          read_table(spark, tables_dir, "watchlist"), stored, f"{out}/articles",
                          f"{out}/archive", f"{out}/quarantine", "batch", _now())
    return base.unionByName(read_written(spark, f"{out}/articles", ARTICLES))


def news_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_explode(_responses(spark, tables_dir))


def news_fetch_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.in_fetch_range(N.news_explode(_responses(spark, tables_dir)), 2).drop("article_json")


def news_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.dedup_in_poll(_ranked(spark, tables_dir))


def news_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_rejects(_ranked(spark, tables_dir))


def news_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_normalize(_ranked(spark, tables_dir))


def append_new_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New articles from the feed, appended to a stored-article table folder and returned."""
    prepare(spark)
    new = N.new_articles(N.normalize(_ranked(spark, tables_dir)), read_table(spark, tables_dir, "news_articles"))
    path = scratch_path(spark, "appended_news")
    new.withColumn("ingested_at", instant_lit(_now())).write.mode("append").parquet(path)
    return read_written(spark, path, ARTICLES).select(*N.ARTICLE_COLUMNS)


def news_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news archive, written as JSON by fetch date and symbol and read back."""
    prepare(spark)
    checkpoint_dir(spark)
    rows = N.archive_rows(N.normalize(_ranked(spark, tables_dir)))
    path = scratch_path(spark, "news_archive")
    archive_news(spark, rows, path)
    return read_news_archive(spark, path)


def repair_news_store(spark: SparkSession, archive_path: str, stored: DataFrame, path: str) -> DataFrame:
    """Append the archived articles missing from ``stored`` and from the additions at ``path``; returns all differences found.

    ``path`` holds the additions of earlier repairs, so a repeated run, also
    one after a failed write, adds only what is still missing.
    """
    archived = N.articles_from_archive(read_news_archive(spark, archive_path))
    whole = stored.select(*ARTICLES.names).unionByName(read_written(spark, path, ARTICLES))
    differences = N.one_sided_articles(archived, whole).checkpoint()
    differences.where("side = 'archived'").select(*ARTICLES.names).write.mode("append").parquet(path)
    return differences.drop("raw_json", "ingested_at")


def news_store_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that only the JSON archive or only the store holds; those lost from the store are added to it."""
    prepare(spark)
    archive = scratch_path(spark, "news_archive")
    archive_news(spark, N.archive_rows(N.normalize(_ranked(spark, tables_dir))), archive)
    return repair_news_store(spark, archive, read_table(spark, tables_dir, "news_articles"), scratch_path(spark, "recovered_news"))


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.article_revisions(N.normalize(_ranked(spark, tables_dir)))


def feed_duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.feed_duplicate_rate(_responses(spark, tables_dir))


def news_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.news_ingest_counts(_ranked(spark, tables_dir), read_table(spark, tables_dir, "news_articles"))
