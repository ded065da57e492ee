"""Materialised intermediate tables and distributed row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Used where a result is expensive or depends on how rows were dealt out,
    and is read more than once; a lost executor then costs one task.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name``: each row's position, from 0, in its group's sort order.

    Rows are dealt out by range, so a group of any size spreads over many
    tasks; each task's rows are numbered locally and shifted by the counts of
    the ranges before it. Group columns must not hold nulls. Rows that tie on
    ``order`` get different positions in a fixed but arbitrary order.
    """
    dealt = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    rows = materialise(dealt, f"{name}-ranges")
    keys = [*group, "_range"]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (rows.withColumn("_local", local).join(starts, keys)
            .withColumn(name, F.col("_local") + F.col("_start")).drop("_range", "_local", "_start"))
