"""What the operators share: Arrow batches of bounded size and id-based splits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
"""Most bytes that Spark packs into one Arrow batch for a Python worker."""


def bound_batches(spark: SparkSession) -> None:
    """Make Spark cut Arrow batches by size, so that long texts never pile up in a Python worker.

    By default a batch holds 10,000 rows of any length.  A smaller limit that
    the session already has is kept.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark._jsparkSession.sessionState().conf().getConfString(name, str(2**31 - 1)).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def texts(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one by one; null gives the empty text."""
    for value in column:
        yield value.as_py() or ""


def words_of(text: str) -> list[bytes]:
    """The runs of other characters than ASCII white space, in UTF-8."""
    return text.encode("utf-8", "replace").split()


def unused(name: str, table: DataFrame) -> str:
    """``name``, with underscores added until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(doc_id: Column, text: Column) -> Column:
    """A key for rows whose ids may be repeated or missing: only rows that are equal in id and text share one."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text"))


def sampled(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows, or all if there are fewer: those whose keys hash below a limit set from the number of rows.

    Each task picks its own rows, so no more than the sample ever leaves them,
    and the choice does not depend on how the table is stored.  Rows equal in
    all columns are returned once.
    """
    share = size / max(1, rows.count())
    return (rows if share >= 1 else rows.where(F.xxhash64(*keys) < int((2 * share - 1) * 2**63))).distinct()


def crc_remainder(key: Column, divisor: int) -> Column:
    """``crc32`` of the key written as text, modulo ``divisor``: a split that stays the same everywhere.

    A null key counts as the empty text.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor
