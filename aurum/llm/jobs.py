"""The text operators applied to the stored tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` or
``labels.parquet`` from it. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import (
    decontamination,
    embeddings,
    language,
    licenses,
    packing,
    repeats,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
    warc,
    whitening,
)
from aurum.llm.shared import stored
from aurum.session import prepare, run_folder

PAGE_RULES = [  # host, start of the path, allowed
    ("net", "/", False),
    ("example.net", "/en/", True),
    ("example.com", "/de/", False),
    ("org", "/fr/", True),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Stable fold number of a document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels, places of the base phrases and a score for every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    model = toxicity.learn_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that repeated 200-byte strings cover in every document, and a digest of the rest."""
    return repeats.cut_repeats(_table(spark, tables_dir, "documents"), length=200)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"), words_each=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack_sequences(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, with those over 4,096 tokens marked."""
    cache = run_folder(spark, "token-counts")
    docs = _table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names and units."""
    return decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs.where(_fold(3) != 1))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list their records."""
    path = run_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding by a cosine of at least 0.9.

    One id of each group is ``kept``. Rows without an id are kept where no row of their group has one.
    """
    groups = embeddings.similar_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte code of every embedding, with its error and that of all embeddings of its label."""
    coded, codebooks = vector_codes.compress_vectors(
        _table(spark, tables_dir, "embeddings"), keep=("vec_id", "label"), parts=16, entries=64, rounds=2
    )
    by_label = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"), components=4)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address, with the rule that decides it, or else the verdict of the character models."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages"), PAGE_RULES)
    verdict = F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict")
    return judged.select("page_id", "host", "path", "rule", verdict, "log_ratio")
