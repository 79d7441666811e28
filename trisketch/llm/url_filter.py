"""URL filtering: host and path rules, and boosted trees on the wording of the URL.

The trees see length, depth, digits, entropy and parameters of a URL, and what
the URLs of its host's suffix look like on average.  They never see which
suffixes were labelled, so they can't repeat a rule for a whole suffix and judge
unknown hosts like known ones.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.batches import sampled, texts
from trisketch.llm.boosting import BoostedTrees, fit
from trisketch.llm.vectors import matrix
from trisketch.workspace import stored

MAX_LABELLED = 20_000
"""About the most labelled URLs that the trees learn from; the suffix statistics use all."""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules, written ``host/path``, that fits: same host or a subdomain, and path prefix."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_suffix_statistics(urls: DataFrame) -> DataFrame:
    """``urls`` with the column ``suffix``: statistics of all URLs whose hosts end in the same two labels.

    They are the number of URLs, and their mean length, digits, slashes and
    hyphens.  Only the order of magnitude is given, as powers of two: exact
    values would name the suffix, and the trees would learn its rule.  URLs without a host share one suffix.  A column
    already named ``suffix`` is replaced.
    """
    name = F.substring_index(host(F.col("url")), ".", -2)
    url = F.coalesce("url", F.lit(""))
    counts = [F.length(url), *[F.length(url) - F.length(F.regexp_replace(url, kind, "")) for kind in ("[0-9]", "/", "-")]]
    suffixes = urls.groupBy(name.alias("_suffix_name")).agg(F.array(*[F.round(F.log2(1 + c)) for c in (F.count("*"), *map(F.avg, counts))]).alias("_suffix"))
    kept = [F.col(f"`{c}`") for c in urls.columns if c != "suffix"]
    return urls.join(stored(suffixes, "url_suffixes"), name == F.col("_suffix_name")).select(*kept, F.col("_suffix").alias("suffix"))


def wording(url: str) -> list[float]:
    """Lexical features of one URL; the empty URL gives zeros."""
    rest = url.partition("://")[2] or url
    where, _, query = rest.partition("?")
    name, _, way = where.partition("/")
    n = max(1, len(url))
    shares = np.array(list(Counter(url).values())) / n
    return [
        len(url), len(name), len(way), way.strip("/").count("/") + bool(way.strip("/")), name.count("."),
        sum(map(str.isdigit, url)) / n, sum(map(str.isdigit, name)), float(-(shares * np.log2(shares)).sum()) if url else 0.0,
        query.count("&") + bool(query), url.count("-"), url.count("%"), float("#" in url), float("." in way),
        float(url.startswith("https")),
    ]


def _rows(urls: list[str], suffixes: np.ndarray) -> np.ndarray:
    return np.hstack([np.array([wording(u) for u in urls]), suffixes])


def url_score(model: BoostedTrees, url: Column, suffix: Column) -> Column:
    """Probability that a URL should be blocked; a null URL is scored as the empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array, statistics: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        return pa.array(model.predict(_rows(list(texts(column)), matrix(statistics))), pa.float64())

    return score(url, suffix)


def fit_url_filter(urls: DataFrame, max_labelled: int = MAX_LABELLED) -> BoostedTrees:
    """Learn from ``urls (url, suffix, blocked)``, where ``blocked`` is null for URLs without a label.

    Of more than ``max_labelled`` labelled URLs, about that many are used,
    chosen by their hashes.  Without labels every URL scores 0.5.
    """
    labelled = urls.where(F.col("url").isNotNull() & F.col("blocked").isNotNull()).select("url", "suffix", F.col("blocked").cast("int").alias("blocked"))
    rows = sorted(sampled(labelled, max_labelled, "url").collect())
    if not rows:
        return fit(np.zeros((0, 0)), np.zeros(0))
    return fit(_rows([r["url"] for r in rows], np.array([r["suffix"] for r in rows])), np.array([r["blocked"] for r in rows]))
