"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming replays an uncommitted micro-batch with the same epoch id
after a restart, so a sink that overwrites exactly what that epoch owns makes
the output exactly-once.

* :class:`SnapshotSink` writes the full result of each epoch to a folder of its
  own, for ``complete`` mode aggregations of bounded size; :func:`read_snapshot`
  takes the newest finished one, so a result is readable at any time.
* :class:`EpochLogSink` writes each epoch's rows to their own folder
  ``<path>/epoch=<id>``, for ``append`` mode output.
* :class:`MergedLog` is such a log that merges old epochs, for streams that
  never end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


MERGED_AT_ONCE = 16
"""Folders of a :class:`MergedLog` that become one."""


def _located(spark: SparkSession, folder: str):
    """A folder's file system and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _delete(spark: SparkSession, folder: str) -> None:
    files, path = _located(spark, folder)
    files.delete(path, True)


class EpochLogSink:
    """Write each epoch's rows to ``<path>/epoch=<epoch_id>``, replacing a partial earlier attempt."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")


class SnapshotSink(EpochLogSink):
    """An epoch log whose every epoch holds the full result.

    Only the newest two results of a run are kept: the last one, and the one
    before for readers that are still at it.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        super().__call__(batch, epoch_id)
        self.written.append(epoch_id)
        while len(self.written) > 2:
            _delete(batch.sparkSession, f"{self.path}/epoch={self.written.pop(0)}")


class MergedLog(EpochLogSink):
    """An epoch log whose number of folders grows with the logarithm of its epochs.

    Every ``at_once`` epochs become one folder ``epochs=<first>-<last>``, every
    ``at_once`` of these a larger one, and so on, so a row is rewritten only a few
    times.  ``merge`` takes the rows of some epochs and returns fewer that say
    the same; the log must be read so that merged and unmerged rows mean the same.

    Only finished epochs are merged, which no restart replays.  A folder counts
    once Spark has marked it with ``_SUCCESS``, and then stands for all smaller
    ones inside it, so a crash at any point loses and repeats nothing.  Replaced
    folders stay until the next merge, for readers that are still at them;
    those of an earlier run stay for good, unread.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], at_once: int | None = None):
        super().__init__(path)
        self.schema, self.merge, self.at_once = schema, merge, at_once or MERGED_AT_ONCE
        self.own: set[tuple[int, int]] = set()
        self.replaced: list[tuple[int, int]] = []

    def _folder(self, span: tuple[int, int]) -> str:
        first, last = span
        return f"{self.path}/epoch={first}" if first == last else f"{self.path}/epochs={first}-{last}"

    def spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        """First and last epoch of each folder that holds current rows, in order."""
        files, root = _located(spark, self.path)
        found = []
        for status in files.listStatus(root) if files.exists(root) else []:
            kind, _, epochs = status.getPath().getName().partition("=")
            if kind in ("epoch", "epochs") and files.exists(_located(spark, f"{self.path}/{kind}={epochs}/_SUCCESS")[1]):
                first, _, last = epochs.partition("-")
                found.append((int(first), int(last or first)))
        current: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda span: (span[0], -span[1])):
            if not current or first > current[-1][1]:
                current.append((first, last))
        return current

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        size = self.at_once
        while epoch_id and epoch_id % size == 0:
            self._merge(batch.sparkSession, epoch_id - size, epoch_id - 1)
            size *= self.at_once
        super().__call__(batch, epoch_id)
        self.own.add((epoch_id, epoch_id))

    def _merge(self, spark: SparkSession, first: int, last: int) -> None:
        parts = [span for span in self.spans(spark) if first <= span[0] and span[1] <= last]
        if len(parts) < 2:
            return
        self.merge(self._rows(spark, parts)).write.mode("overwrite").parquet(self._folder((first, last)))
        for span in self.replaced:
            _delete(spark, self._folder(span))
        self.replaced = [span for span in parts if span in self.own]
        self.own = self.own.difference(parts) | {(first, last)}

    def _rows(self, spark: SparkSession, spans: list[tuple[int, int]]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*map(self._folder, spans))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows logged so far; none if nothing was written."""
        spans = self.spans(spark)
        return self._rows(spark, spans) if spans else spark.createDataFrame([], self.schema)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest result that a :class:`SnapshotSink` has written."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max("epoch")).first()[0]
    return log.where(F.col("epoch") == F.lit(newest)).drop("epoch")


def read_epoch_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of an epoch log, with their ``epoch`` column; empty when nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, epoch int")


def run_until_done(query: StreamingQuery, stop=None, poll_seconds: float = 0.2) -> None:
    """Wait for a query to finish, stopping it once ``stop()`` is true; re-raise its failure.

    The stop is requested from the caller's thread, never from inside a
    micro-batch callback.
    """
    while query.isActive:
        if stop is not None and stop():
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    exc = query.exception()
    if exc is not None:
        raise exc
