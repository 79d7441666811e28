"""Streaming sources: Parquet tables and files read as streams, and a socket feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trisketch.sources.items import parse_item_lines


MAX_BATCH_BYTES = 64 << 30
"""Most bytes of files in one micro-batch, so that a large table isn't read as a single one."""


def _limited(spark: SparkSession, max_files: int | None):
    name, most = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return spark.readStream.option(name, most)


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream with a declared schema.

    ``path`` is a folder of Parquet files, whose new files become new
    micro-batches, or a single Parquet file, which is streamed from its folder
    with a file-name filter.  Micro-batches hold ``max_files_per_trigger`` files,
    or by default at most ``MAX_BATCH_BYTES``.
    """
    reader = _limited(spark, max_files_per_trigger).schema(schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.isFile(place):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def feed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Item lines from the recording of a live text feed, in the form that :func:`socket_item_stream` gives.

    ``path`` is a folder of text files, to which a recorder may still be
    adding.  Each line holds the receive time in microseconds since 1970, a tab
    and the line as received.  Unlike a socket, files can be read again, so a
    job that was stopped loses nothing.
    """
    lines = _limited(spark, max_files_per_trigger).option("recursiveFileLookup", "true").text(path)
    at = F.substring_index("value", "\t", 1)
    return parse_item_lines(lines.select(
        F.timestamp_micros(at.try_cast("long")).alias("received_at"), F.expr("substring(value, instr(value, '\t') + 1)").alias("line")))


def socket_item_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Item lines from a live TCP text feed, one integer per line, with their receive time.

    The socket source cannot replay data after a failure, so a job reading it
    recovers only what was already committed; use a file or table source
    where recovery matters.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return parse_item_lines(lines.select(F.current_timestamp().alias("received_at"), F.col("value").alias("line")))
