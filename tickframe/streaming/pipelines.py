"""Continuous versions of ingestion and curation with Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Each micro-batch is handled in ``foreachBatch``
by the same batch code as the one-shot jobs, and every write it makes is
idempotent: inserts are anti-joined with what is already stored, archives
and quarantines are written per batch id with partition overwrite, and
curated rows are recomputed from the stored tables and upserted by key. A
retried batch therefore changes nothing, and no watermark ever drops a late
row.

``drain=True`` processes everything pending and stops (``availableNow``);
otherwise batches fire on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, at_or_after, at_or_before, bar_start_us, epoch_us, floor_us, instant_lit, utc_date,
)
from tickframe.operators import bars as B
from tickframe.operators import news_ingest as N
from tickframe.operators import reactions as R
from tickframe.operators.alerts import price_alerts
from tickframe.operators.trade_ingest import TRADE_KEY
from tickframe.plans.curation import trades_around, upsert_partitions
from tickframe.plans.ingest import archive_news, ingest_trade_frames
from tickframe.schemas import ALERTS, ARTICLES, BARS, NEWS_RESPONSES, REACTIONS, TRADES
from tickframe.session import prepare
from tickframe.sources.sinks import overwrite_partitions, read_written
from tickframe.streaming.stopping import stoppable


def _current(table) -> DataFrame:
    """A stored table as of now: ``table`` may be a DataFrame or a function that reads it afresh."""
    return table() if callable(table) else table


def start_stream(stream: DataFrame, handler, checkpoint: str, trigger_seconds: int, drain: bool, name: str) -> StreamingQuery:
    # Micro-batches run on a copy of the session's settings taken at start, so pin them first.
    prepare(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(stoppable(handler)).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def trade_ingest_stream(spark: SparkSession, frames: DataFrame, stored: DataFrame, out_root: str, checkpoint: str,
                        trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Ingest streamed trade frames into ``out_root/trades`` (plus archive and quarantine).

    ``stored`` is the stored trade table the stream starts from; rows the
    stream inserted are read back from ``out_root/trades`` for every batch, so
    keys stored by earlier batches are never inserted twice, and a copy that
    arrived earlier than the stored one (landed late) takes its place.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest_trade_frames(batch.sparkSession, batch, stored, f"{out_root}/trades", f"{out_root}/archive",
                            f"{out_root}/quarantine", f"b{batch_id:012d}", datetime.now(timezone.utc))

    return start_stream(frames, handle, checkpoint, trigger_seconds, drain, "trade_ingest")


def ingest_landed_articles(spark: SparkSession, watchlist: DataFrame, stored: DataFrame, out_root: str, label: str) -> None:
    """Bring the articles that batch ``label`` mentions up to date with every response landed so far.

    Which copy of an article counts depends on its whole poll and on earlier
    polls, any of which may land late or in parts. All landed copies of the
    touched ids are therefore judged again, and the outcome is appended under
    the batch's label; an id that cannot be stored (any more) gets a row
    without a symbol. The last batch that touched an id holds its state.
    """
    landed = _logged(spark, f"{out_root}/landed", NEWS_RESPONSES)
    own = N.explode_responses(landed.where(F.col("batch") == label)).persist()
    ids = own.select("article_id").where("article_id is not null").distinct().persist()
    known = N.explode_responses(landed.drop("batch")).join(ids, "article_id", "left_semi")
    without_id = own.where("article_id is null").select(*known.columns)
    ranked = N.with_symbol_rank(known.unionByName(without_id), watchlist).persist()
    normalized = N.normalize(ranked)
    overwrite_partitions(N.news_rejects(ranked).withColumn("batch", F.lit(label)), f"{out_root}/quarantine", ["batch"])
    judged = known.select(utc_date("fetched_at").alias("fetch_date"), "article_id").distinct()
    archive_news(spark, N.archive_rows(normalized), f"{out_root}/archive", judged)
    new = N.new_articles(normalized, stored).withColumn("ingested_at", instant_lit(datetime.now(timezone.utc)))
    overwrite_partitions(ids.join(new, "article_id", "left").withColumn("batch", F.lit(label)), f"{out_root}/articles", ["batch"])
    for df in (ranked, ids, own):
        df.unpersist()


REJECTS = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                        T.StructField("article_id", T.LongType()), T.StructField("reason", T.StringType())])


def _logged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    return read_written(spark, path, with_batch)


def _last_batches(spark: SparkSession, out_root: str) -> DataFrame:
    return _logged(spark, f"{out_root}/articles", ARTICLES).groupBy("article_id").agg(F.max("batch").alias("batch"))


def streamed_articles(spark: SparkSession, out_root: str) -> DataFrame:
    """The articles that the news stream has added to the stored ones so far."""
    log = _logged(spark, f"{out_root}/articles", ARTICLES)
    return log.join(_last_batches(spark, out_root), ["article_id", "batch"], "left_semi").where("symbol is not null").select(*ARTICLES.names)


def streamed_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """The article copies that the news stream has refused so far, each with its reason."""
    log = _logged(spark, f"{out_root}/quarantine", REJECTS)
    refused = log.where("article_id is not null").join(_last_batches(spark, out_root), ["article_id", "batch"], "left_semi")
    return refused.unionByName(log.where("article_id is null")).select("response_id", "pos", "article_id", "reason")


def news_ingest_stream(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, stored: DataFrame,
                       out_root: str, checkpoint: str, trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Ingest streamed news responses under ``out_root``; read them with ``streamed_articles`` and ``streamed_rejects``.

    Each micro-batch is first landed (per batch id, overwritten on retry).
    However polls are split over batches, delayed or drained midway, the
    result equals that of one batch run over all landed responses.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        label = f"b{batch_id:012d}"
        overwrite_partitions(batch.withColumn("batch", F.lit(label)), f"{out_root}/landed", ["batch"])
        ingest_landed_articles(spark, watchlist, stored, out_root, label)

    return start_stream(responses, handle, checkpoint, trigger_seconds, drain, "news_ingest")


def bar_stream(spark: SparkSession, trade_stream: DataFrame, stored_trades: DataFrame, bar_path: str,
               checkpoint: str, bar_minutes: int = 5, trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Keep the bar table current as stored trades stream in, late trades included.

    Each batch names the bars it touches; those bars are recomputed from all
    stored trades of their symbol and interval (the scan bounded by the
    touched time span) and upserted by key. The stream follows the stored
    table, so a batch's trades are part of ``stored_trades``. No aggregation
    state is kept, so nothing is dropped for lateness and state does not
    grow with the history.
    """
    _whole_bars(bar_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_touched_bars(spark, batch, _current(stored_trades), bar_path, bar_minutes)

    return start_stream(trade_stream, handle, checkpoint, trigger_seconds, drain, "bar_stream")


def _whole_bars(bar_minutes: int) -> None:
    if 60 % bar_minutes:
        raise ValueError("bar_minutes must divide 60 for the streaming bar table")


def refresh_touched_bars(spark: SparkSession, arrived: DataFrame, stored: DataFrame, bar_path: str, bar_minutes: int,
                         day_column: str | None = None, distinct: bool = False) -> None:
    """Recompute the bars that the ``arrived`` trades fall into from all ``stored`` trades, and upsert them.

    ``day_column`` names the column that holds a stored trade's UTC day, if
    the store is partitioned by it. With ``distinct``, a trade stored several
    times counts once.
    """
    width = bar_minutes * MICROS_PER_MINUTE
    touched = arrived.select("symbol", bar_start_us("trade_timestamp", bar_minutes).alias("_bar_us")).distinct()
    span = touched.agg(F.min("_bar_us").alias("lo"), F.max("_bar_us").alias("hi")).first()
    if span["lo"] is None:
        return
    scope = stored.where(at_or_after("trade_timestamp", span["lo"]) & at_or_before("trade_timestamp", span["hi"] + width))
    if day_column:
        first, last = (F.to_date(F.timestamp_micros(F.lit(span[end]))) for end in ("lo", "hi"))
        scope = scope.where(F.col(day_column).between(first, last))
    scope = scope.withColumn("_bar_us", bar_start_us("trade_timestamp", bar_minutes)) \
        .join(touched, ["symbol", "_bar_us"], "left_semi").select(*TRADE_KEY, "_bar_us")
    # Repeats share their bar, so they are already in one place after the join.
    fresh = B.trade_summaries(scope.distinct() if distinct else scope, bar_minutes).withColumn("created_at", F.current_timestamp())
    upsert_partitions(spark, bar_path, BARS, fresh, ["symbol", "window_start", "window_end"], "bar_date", F.to_date("window_start"))


LANDED_TRADES = T.StructType([*(f for f in TRADES.fields if f.name in TRADE_KEY), T.StructField("day", T.DateType()),
                              T.StructField("batch", T.StringType())])


def landed_bar_stream(spark: SparkSession, landings: DataFrame, root: str, checkpoint: str, bar_minutes: int = 5,
                      trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Keep the bar table ``root/bars`` current from trades that land as files, in any order and repeatedly.

    The trades of each micro-batch are kept in ``root/trades`` by day and
    batch (a retried batch replaces its own). The bars they fall into are then
    recomputed from all trades landed so far, each distinct one counted once,
    so a file landed again changes nothing and late trades update their bar.
    """
    _whole_bars(bar_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        label = F.lit(f"b{batch_id:012d}")
        arrived = batch.select(*TRADE_KEY).withColumn("day", utc_date("trade_timestamp")).withColumn("batch", label)
        overwrite_partitions(arrived, f"{root}/trades", ["day", "batch"])
        landed = read_written(spark, f"{root}/trades", LANDED_TRADES)
        refresh_touched_bars(spark, landed.where(F.col("batch") == label), landed, f"{root}/bars", bar_minutes, "day", distinct=True)

    return start_stream(landings, handle, checkpoint, trigger_seconds, drain, "landed_bars")


def touched_article_stream(spark: SparkSession, news_stream: DataFrame, trade_stream: DataFrame, stored_news: DataFrame,
                           stored_trades: DataFrame, recompute: Callable[[DataFrame, DataFrame], None], checkpoint: str, name: str,
                           pre_minutes: int, post_minutes: int, trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Call ``recompute(articles, trades)`` for the articles that each micro-batch touches.

    Articles and trades arrive on one unioned stream of "touches". A new
    article touches itself; a trade touches every stored article of its
    symbol whose window holds it, so a trade that arrives after its article
    still counts. ``trades`` are all stored ones around the articles.
    ``stored_news`` and ``stored_trades`` may be functions that read the
    tables afresh for every batch.
    """
    touches = news_stream.select("symbol", F.col("published_at").alias("ts"), F.lit("n").alias("kind"),
                                 F.col("article_id")).unionByName(
        trade_stream.select("symbol", F.col("trade_timestamp").alias("ts"), F.lit("t").alias("kind"),
                            F.lit(None).cast("long").alias("article_id")))
    def handle(batch: DataFrame, batch_id: int) -> None:
        direct = batch.where(F.col("kind") == "n").select("article_id")
        trade_touch = batch.where(F.col("kind") == "t").select("symbol", epoch_us("ts").alias("_ts"))
        span = trade_touch.agg(F.min("_ts").alias("lo"), F.max("_ts").alias("hi")).first()
        ids = direct
        if span["lo"] is not None:
            lo = span["lo"] - post_minutes * MICROS_PER_MINUTE
            hi = span["hi"] + pre_minutes * MICROS_PER_MINUTE
            # Articles meet trades hour by hour, so that a busy symbol spreads over many tasks.
            opens, closes = F.col("_t") - pre_minutes * MICROS_PER_MINUTE, F.col("_t") + post_minutes * MICROS_PER_MINUTE
            near = _current(stored_news).where(at_or_after("published_at", lo) & at_or_before("published_at", hi)) \
                .select("article_id", "symbol", epoch_us("published_at").alias("_t")) \
                .withColumn("_h", F.explode(F.sequence(floor_us(opens, MICROS_PER_HOUR), floor_us(closes, MICROS_PER_HOUR), F.lit(MICROS_PER_HOUR))))
            times = trade_touch.select(F.col("symbol").alias("_s"), "_ts", floor_us(F.col("_ts"), MICROS_PER_HOUR).alias("_th")).distinct()
            hit = near.join(times, (F.col("symbol") == F.col("_s")) & (F.col("_h") == F.col("_th")) & F.col("_ts").between(opens, closes), "left_semi")
            ids = ids.unionByName(hit.select("article_id"))
        articles = _current(stored_news).join(ids.distinct(), "article_id", "left_semi").checkpoint()
        if articles.isEmpty():
            return
        recompute(articles, trades_around(_current(stored_trades), articles, pre_minutes, post_minutes))

    return start_stream(touches, handle, checkpoint, trigger_seconds, drain, name)


def reaction_stream(spark: SparkSession, news_stream: DataFrame, trade_stream: DataFrame, stored_news: DataFrame,
                    stored_trades: DataFrame, table_path: str, checkpoint: str, pre_minutes: int = 15,
                    post_minutes: int = 60, trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Reaction rows kept current as articles and trades stream in; one row per article, whatever order they come in."""
    def recompute(articles: DataFrame, trades: DataFrame) -> None:
        fresh = R.news_trade_windows(articles, trades, pre_minutes, post_minutes).withColumn("created_at", F.current_timestamp())
        upsert_partitions(spark, table_path, REACTIONS, fresh, ["news_id"], "pub_date", F.to_date("published_at"))

    return touched_article_stream(spark, news_stream, trade_stream, stored_news, stored_trades, recompute, checkpoint, "reaction_stream",
                                  pre_minutes, post_minutes, trigger_seconds, drain)


def seed_reactions(news: DataFrame, trades: DataFrame, table_path: str, pre_minutes: int = 15, post_minutes: int = 60) -> None:
    """Start the reaction table with the rows of all stored articles, for ``reaction_stream`` to go on from."""
    rows = R.news_trade_windows(news, trades, pre_minutes, post_minutes).withColumn("created_at", F.current_timestamp())
    overwrite_partitions(rows.withColumn("pub_date", F.to_date("published_at")), table_path, ["pub_date"])


def alert_stream(spark: SparkSession, news_stream: DataFrame, trade_stream: DataFrame, stored_news: DataFrame, stored_trades: DataFrame,
                 table_path: str, checkpoint: str, pre_minutes: int = 15, post_minutes: int = 60, threshold_pct: float = 0.5,
                 trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Price alerts raised as articles and trades stream in.

    The table keeps a row for every article seen, without an ``alert_time``
    while it has no alert, so that late trades can also withdraw one.
    """
    def recompute(articles: DataFrame, trades: DataFrame) -> None:
        alerts = price_alerts(articles, trades, pre_minutes, post_minutes, threshold_pct).drop("symbol", "published_at")
        fresh = articles.select("article_id", "symbol", "published_at").join(alerts, "article_id", "left")
        upsert_partitions(spark, table_path, ALERTS, fresh, ["article_id"], "pub_date", F.to_date("published_at"))

    return touched_article_stream(spark, news_stream, trade_stream, stored_news, stored_trades, recompute, checkpoint, "alert_stream",
                                  pre_minutes, post_minutes, trigger_seconds, drain)
