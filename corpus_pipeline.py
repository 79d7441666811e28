"""From raw documents to a tokenized training mix, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the
next one, with the columns of ``documents``; the last one returns tokens.
``run`` applies them all and keeps every stage's result as Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.batches import bound_batches, unused
from trisketch.llm.language import UNDETERMINED, fit_languages
from trisketch.llm.line_dedup import remove_boilerplate
from trisketch.llm.mixing import mix_sources, tempered_weights
from trisketch.llm.queries import word_encoder
from trisketch.llm.simhash import near_duplicates
from trisketch.sources.tables import read_table
from trisketch.workspace import stored

LEAST_KNOWN = 0.3
"""Share of a text's trigrams that its language must know, as a part of what it knows in a typical text."""

CHANCE = 0.01
"""Share of its trigrams that a text in another script may have in common with a language by chance."""


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in none of the labelled languages; fill in missing languages.

    If no document has a language, nothing can be learned and all of them go.
    """
    bound_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.lit(False))
    least = F.create_map(*[F.lit(x) for lang, share in zip(model.languages, model.typical) for x in (lang, max(CHANCE, LEAST_KNOWN * share))])
    # A filter on the model's column would run the model twice, in two Python workers a task; a generator runs it once.
    found, known = unused("_found", docs), lambda f: (f["lang"] != UNDETERMINED) & (f["score"] >= least[f["lang"]])
    kept = docs.select("*", F.explode(F.filter(F.array(model.column(F.col("text"))), known)).alias(found))
    return kept.withColumn("lang", F.coalesce("lang", f"{found}.lang")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that many sources share, and documents of which nothing is left."""
    cleaned = remove_boilerplate(docs).where(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, with the smallest id if any has one.

    Rows are told apart by a number of their own, as ids may be repeated or missing.
    """
    bound_batches(spark)
    row = unused("_row", docs)
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    found = stored(found.join(rows.select(row, "doc_id"), row), "similar_rows")
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", row)
    groups = found.groupBy("component_id").agg(F.min(order)[row].alias("kept"), F.count("*").alias("n")).where("n > 1")
    others = found.join(stored(groups, "similar_groups"), "component_id").where(F.col(row) != F.col("kept")).select(row)
    return rows.join(stored(others, "similar_documents"), row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh as the square root of their size, in random order."""
    return mix_sources(docs, tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, and the text that they decode to."""
    bound_batches(spark)
    coded = docs.select("doc_id", "lang", "source", word_encoder().round_trip(F.col("text")).alias("c"))
    return coded.select("doc_id", "lang", "source", F.floor(F.length("c.tokens") / 4).alias("n_tokens"), "c.tokens", "c.decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_similar),
    ("mixing sources", mix),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
