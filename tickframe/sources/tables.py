"""Reading the stored tables and the landed feeds.

Every table lives as ``<tables_dir>/<name>.parquet``. Reads pass an explicit
schema so that a drifting file fails loudly instead of changing types, and
so that streaming reads (which need a schema up front) share the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; the Parquet reader prunes columns and pushes filters."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an unbounded file stream; new files are picked up as they land.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder filtered to its name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def read_news_responses(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed news responses with the explicit envelope schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(TABLE_SCHEMAS["news_responses"]).parquet(path)


def follow_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that jobs write under ``path`` as a stream, which may start before the first row is written.

    Rows that are written again come again; files replaced before they were read are left out.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).options(recursiveFileLookup=True, ignoreMissingFiles=True).parquet(path)
