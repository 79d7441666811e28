"""Text quality scores from statistics of the whole text and boosted trees.

``document_statistics`` reduces a text to a short vector of shares and ratios
(kinds of characters, word and line lengths, repeated words and lines) that do
not depend on its language.  The trees learn from a bounded sample of labelled
documents; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import sampled, texts
from trisketch.llm.boosting import BoostedTrees, fit

MAX_LABELLED = 20_000
"""About the most labelled documents that the classifier learns from."""

_BLOCK = 1 << 20
_BYTES = np.arange(256)
_KINDS = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122),  # a-z
    (_BYTES >= 65) & (_BYTES <= 90),  # A-Z
    (_BYTES >= 48) & (_BYTES <= 57),  # 0-9
    _BYTES >= 128,
    np.isin(_BYTES, list(b".,;:'\"-()")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
]).astype(float)


def _ratio(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def document_statistics(text: str) -> list[float]:
    """Statistics of one text; the empty text gives zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(256)
    for start in range(0, len(data), _BLOCK):
        counts += np.bincount(data[start : start + _BLOCK], minlength=256)
    shares = counts / max(1, len(data))
    seen = shares[shares > 0]
    words, lines = text.split(), text.split("\n")
    distinct = len(set(words))
    return [
        np.log1p(len(data)),
        *(_KINDS @ shares),
        -float((seen * np.log2(seen)).sum()),
        _ratio(len(data), len(words)),
        _ratio(distinct, len(words)),
        _ratio(distinct, len(words) ** 0.5),
        _ratio(_KINDS[4:].sum(axis=0) @ counts, len(words)),
        _ratio(len(set(lines)), len(lines)) if text else 0.0,
        _ratio(len(words), len(lines)),
        _ratio(max(map(len, words), default=0), 1),
    ]


def statistics_column(text: Column) -> Column:
    """:func:`document_statistics` of a text column as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def statistics(column: pa.Array) -> pa.Array:
        return pa.array([document_statistics(t) for t in texts(column)], pa.list_(pa.float64()))

    return statistics(text)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> BoostedTrees:
    """Learn quality from ``documents (doc_id, text)`` and ``labels (doc_id, quality)``.

    Rows without an id or a 0/1 label are skipped.  Of more than
    ``max_labelled`` labelled ids, about that many are used, a sample that does
    not depend on how the tables are stored.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    sample = sampled(known.select("doc_id", F.col("quality").cast("int").alias("label")), max_labelled, "doc_id")
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", statistics_column(F.col("text")).alias("x"))
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["x"]))
    return fit(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        rows = np.array([document_statistics(t) for t in texts(column)])
        return pa.array(model.predict(rows) if len(rows) else np.zeros(0), pa.float64())

    return score(text)
