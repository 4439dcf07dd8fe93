"""Corpus jobs over a folder of tables: each is a function of (spark, tables folder).

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label) as Parquet. Tokenizer files lie in the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrend.llm import bpe, decontamination, licenses, line_dedup, near_duplicates, page_text, pii, quality, token_counts, toxicity, vector_codes, vector_search


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product of whole numbers."""
    vectors = vector_search.quantize(table(spark, folder, "embeddings"))
    return vector_search.search(vectors.where("id % 50 = 0"), vectors)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document under a unigram model."""
    costs = token_counts.read_vocabulary(str(tokenizer_file("piece_bpe_32k.model")))
    return token_counts.count_tokens(table(spark, folder, "documents"), costs)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the good ones among two thirds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs.where(~held_out()), labels.where("quality = 1").where(~held_out()))
    return quality.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    coded = bpe.encode(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").read_text())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from two thirds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand earlier, exactly or nearly."""
    return line_dedup.remove_repeated(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans as text with a digest of those found by pattern."""
    docs = table(spark, folder, "documents")
    found = pii.find(docs, pii.fit(pii.labelled_table(spark)))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.withColumn("base", F.expr("filter(spans, s -> s.by_pattern)")).select(
        "doc_id",
        *[F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in pii.PATTERNS],
        F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents and number of similar texts, for every document."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or grants. A full notice scores 1, a mere mention 0.5."""
    labels = "array_join(array_sort(array_distinct({}.label)), ',')"
    return licenses.scan(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.expr(labels.format("phrases")).alias("base_labels"),
        F.expr(labels.format("concat(phrases, notices)")).alias("labels"),
        F.expr("CASE WHEN size(notices) > 0 THEN 1.0D WHEN size(phrases) > 0 THEN 0.5D ELSE 0.0D END").alias("score"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and the share."""
    return decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with their errors, and a digest of the codebooks."""
    return vector_codes.encode(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(table(spark, folder, "pages"))
