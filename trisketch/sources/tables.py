"""Named Parquet tables in a folder, and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


GRAPH_SETS_SCHEMA = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

EDGE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("graph_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

EDGE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("graph_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ITEM_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("item", T.LongType()),
    ]
)

ITEM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
