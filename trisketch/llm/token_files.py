"""Document lengths from flat token files.

A token file is a plain sequence of token ids with a separator id after each
document, and no index.  The files are cut into blocks that are searched for
separators on their own.  A running maximum over the blocks of a file then
tells every block where the document that it begins with started, and a
running sum how many documents ended before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from trisketch.workspace import stored


BLOCK_BYTES = 8 << 20
"""Size of the blocks that files are searched in."""


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named as Spark does, such as ``file:/a`` or ``s3://b/c``."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def token_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(path, length)`` of the files in a folder; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length")


def _separators(separator: int, kind: np.dtype):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["path"])
                with system.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(min(BLOCK_BYTES, row["length"] - row["start"]), row["start"]), kind)
                at = np.flatnonzero(tokens == separator) + row["start"] // kind.itemsize
                end = row["length"] // kind.itemsize
                if row["start"] + BLOCK_BYTES >= row["length"] and (not len(at) or at[-1] != end - 1):
                    at = np.append(at, end)  # the file ends within a document
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([row["path"]]), "start": pa.array([row["start"]], pa.int64()),
                    "ends": pa.array([at], pa.list_(pa.int64())),
                })

    return search


def count_tokens(files: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """``(path, document, n_tokens)`` for each document in the token files ``(path, length)``.

    ``document`` numbers a file's documents from 0; their separators don't
    count as tokens.  Two separators in a row enclose an empty document.
    Tokens after the last separator are a document as well.  Empty files have
    none.  A file that doesn't hold whole tokens raises an error.
    """
    kind = np.dtype(dtype)
    broken = F.raise_error(F.concat(F.lit("not a whole number of tokens: "), F.col("path"))).cast("boolean")
    files = files.where(F.when(F.col("length") % kind.itemsize == 0, F.col("length") > 0).otherwise(broken))
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK_BYTES).cast("long"))
    blocks = files.select("path", "length", F.explode(starts).alias("start")).repartition("path", "start")
    found = stored(blocks.mapInArrow(_separators(separator, kind), "path string, start long, ends array<long>"), "token_blocks")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "start", F.size("ends").alias("n"), F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last"))
    sums = sums.select(
        "path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"))
    previous = F.concat(F.array("last"), F.slice("ends", 1, F.size("ends") - 1))
    lengths = F.zip_with("ends", previous, lambda end, last: end - last - 1)
    return (
        found.where(F.size("ends") > 0).join(sums, ["path", "start"])
        .select("path", "documents", F.posexplode(lengths).alias("at", "n_tokens"))
        .select("path", (F.col("documents") + F.col("at")).alias("document"), "n_tokens")
    )
