"""Bars published once, when they can be called complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.joins import bounded_broadcast
from tickframe.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, at_or_after, bar_start_us, epoch_us, utc_date
from tickframe.operators import bars as B
from tickframe.operators.trade_ingest import TRADE_KEY
from tickframe.schemas import BARS, TRADES
from tickframe.sources.sinks import overwrite_partitions, read_written
from tickframe.streaming.pipelines import start_stream

_BATCH = T.StructField("batch", T.StringType())
_TRADES = T.StructType([*(f for f in TRADES.fields if f.name in TRADE_KEY), T.StructField("day", T.DateType()), _BATCH])
_FILES = T.StructType([T.StructField("latest_us", T.LongType()), _BATCH])
_CLOSED = T.StructType([*(f for f in BARS.fields if f.name != "created_at"), T.StructField("closed_at", T.TimestampType()), _BATCH])
_LATE = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("window_start", T.TimestampType()), T.StructField("late", T.LongType()), _BATCH])


def close_bars(spark: SparkSession, batch: DataFrame, label: str, root: str, bar_minutes: int, delay_minutes: int) -> None:
    """Take in the landed files of one micro-batch: publish the bars they close and count trades that come too late.

    Works from the tables that earlier batches left under ``root``, and writes
    only its own partitions, so a repeated batch replaces what it wrote. Files
    count in the order in which they landed, also within a batch.
    """
    earlier = lambda name, schema: read_written(spark, f"{root}/{name}", schema).where(F.col("batch") < label)
    # A micro-batch holds a handful of files.
    files = batch.groupBy("landing_id").agg(F.min("landed_at").alias("landed_at"), F.max(epoch_us("trade_timestamp")).alias("latest")) \
        .orderBy("landed_at", "landing_id").collect()
    known = earlier("files", _FILES).agg(F.max("latest_us")).first()[0]
    latest, reached = known, []
    for file in files:
        latest = file["latest"] if latest is None else max(latest, file["latest"])
        reached.append(latest)
    width, delay = bar_minutes * MICROS_PER_MINUTE, delay_minutes * MICROS_PER_MINUTE

    def closing(start: F.Column) -> F.Column:
        """Place of the file that closes the bar starting at ``start``: -1 if an earlier batch did, NULL if none has."""
        complete_at = start + width + delay
        before = F.when(complete_at <= (known if known is not None else -2 ** 62), F.lit(-1))
        place = F.array_position(F.transform(F.array(*map(F.lit, reached)), lambda at: at >= complete_at), True)
        return F.coalesce(before, F.when(place > 0, (place - 1).cast("int")))

    order = F.create_map(*[F.lit(x) for i, file in enumerate(files) for x in (file["landing_id"], i)])
    arrived = batch.groupBy(*TRADE_KEY).agg(F.min(order[F.col("landing_id")]).alias("file")).withColumn("day", utc_date("trade_timestamp"))
    days = [r[0] for r in arrived.select("day").distinct().collect()]  # a file covers a few days
    stored = earlier("trades", _TRADES)
    new = arrived.join(stored.where(F.col("day").isin(days)), TRADE_KEY, "left_anti").checkpoint()
    overwrite_partitions(new.select(*TRADE_KEY, "day").withColumn("batch", F.lit(label)), f"{root}/trades", ["day", "batch"])

    # Bars that this batch closes began after those that were closed before.
    since = (known or 0) - delay - width - width
    pending = stored.where(F.col("day") >= F.to_date(F.timestamp_micros(F.lit(since - since % MICROS_PER_DAY)))).where(at_or_after("trade_timestamp", since))
    both = pending.select(*TRADE_KEY, F.lit(-1).alias("file")).unionByName(new.select(*TRADE_KEY, "file"))
    # Trades of one bar close together, so the place is looked up once for each bar's start, of which a day has few.
    timed = both.withColumn("start", bar_start_us("trade_timestamp", bar_minutes))
    places = timed.select("start").distinct().withColumn("closing", closing(F.col("start"))).checkpoint()
    placed = timed.join(bounded_broadcast(places), "start")
    bars = B.trade_summaries(placed.where("closing >= 0 and file <= closing"), bar_minutes)
    landed_at = F.array(*[F.lit(file["landed_at"]) for file in files])
    bars = bars.withColumn("closed_at", F.get(landed_at, closing(epoch_us("window_start"))))
    overwrite_partitions(bars.withColumn("batch", F.lit(label)), f"{root}/closed", ["batch"])
    late = placed.where("file > closing").groupBy("symbol", F.timestamp_micros("start").alias("window_start")).agg(
        F.count("*").alias("late"))
    overwrite_partitions(late.withColumn("batch", F.lit(label)), f"{root}/late", ["batch"])
    overwrite_partitions(spark.createDataFrame([(reached[-1], label)], _FILES), f"{root}/files", ["batch"])


def closed_bar_stream(spark: SparkSession, landings: DataFrame, root: str, checkpoint: str, bar_minutes: int = 5, delay_minutes: int = 10,
                      trigger_seconds: int = 60, drain: bool = False) -> StreamingQuery:
    """Publish each bar once under ``root``, when trades ``delay_minutes`` past its end have landed; read them with ``closed_bars``."""
    if 60 % bar_minutes:
        raise ValueError("bar_minutes must divide 60")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            close_bars(spark, batch, f"b{batch_id:012d}", root, bar_minutes, delay_minutes)

    return start_stream(landings, handle, checkpoint, trigger_seconds, drain, "closed_bars")


def closed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars published so far, each with the number of its trades that came too late."""
    late = read_written(spark, f"{root}/late", _LATE).groupBy("symbol", "window_start").agg(F.sum("late").alias("late_trades"))
    return read_written(spark, f"{root}/closed", _CLOSED).drop("batch").join(late, ["symbol", "window_start"], "left").fillna(0, ["late_trades"])
