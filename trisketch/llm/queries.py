"""Corpus jobs over a folder of tables: each function takes ``(spark, folder)``.

The tables are ``documents (doc_id, text, lang, source, ...)``, ``labels
(doc_id, quality, ...)``, ``embeddings (vec_id, embedding, ...)`` and ``pages
(page_id, url, ...)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.batches import bound_batches, crc_remainder
from trisketch.llm.bpe import WordEncoder
from trisketch.llm.language import fit_languages
from trisketch.llm.line_dedup import remove_boilerplate
from trisketch.llm.mixing import mix_sources, tempered_weights
from trisketch.llm.quality import fit_quality, quality_score
from trisketch.llm.simhash import near_duplicates
from trisketch.llm.substring_dedup import repeated_passages, without_spans
from trisketch.llm.url_filter import fit_url_filter, host, matching_rule, path, url_score, with_suffix_statistics
from trisketch.llm.vector_dedup import near_duplicate_vectors
from trisketch.llm.vector_search import nearest
from trisketch.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
"""Verdicts for hosts with their subdomains, by path prefix."""

WORD_VOCABULARY = "word_bpe_49k.json"


def word_encoder(folder: str | None = None) -> WordEncoder:
    """The word vocabulary in a folder of tokenizers, which defaults to ``$TOKENIZER_DIR``."""
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier that never saw a third of them, marked as held out."""
    bound_batches(spark)
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    model = fit_quality(documents, labels.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    bound_batches(spark)
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    bound_batches(spark)
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix in random order, with sources weighted by the square root of their size."""
    documents = read_table(spark, folder, "documents")
    return mix_sources(documents, tempered_weights(documents), copy="copy")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by filters that never saw a fifth of them, marked as held out."""
    bound_batches(spark)
    documents = read_table(spark, folder, "documents")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    bound_batches(spark)
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    bound_batches(spark)
    documents = read_table(spark, folder, "documents")
    coded = documents.select("doc_id", word_encoder(tokenizers).round_trip(F.col("text")).alias("c"))
    return coded.select(
        "doc_id", F.floor(F.length("c.tokens") / 4).alias("n_tokens"), F.sha2("c.tokens", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them lie in passages of 35 words or more that appear elsewhere, and a digest of the others."""
    bound_batches(spark)
    found = repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = found.select("doc_id", without_spans(F.col("text"), F.col("repeats")).alias("kept"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page: by the longest rule that fits, else by trees learned from ruled URLs."""
    bound_batches(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    pages = pages.select("*", matching_rule(F.col("host"), F.col("path"), URL_RULES).alias("rule"))
    by_rule = F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair])[F.col("rule")]
    pages = with_suffix_statistics(pages)
    model = fit_url_filter(pages.select("url", "suffix", (by_rule == "block").alias("blocked")))
    by_wording = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    scored = pages.select("*", url_score(model, F.col("url"), F.col("suffix")).alias("score"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_wording).alias("verdict"), "score")
