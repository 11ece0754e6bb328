"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Its result is stored before the next stage reads it. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import decontamination, language, packing, repeats, simhash
from aurum.llm.jobs import tokenizer_file
from aurum.llm.shared import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str, languages: tuple[str, ...] = ()
) -> DataFrame:
    """Keep documents whose language can be told, and fill in ``lang`` where it is missing.

    Those without any letter go. If ``languages`` are named, only documents
    stay whose text reads like one of them, whatever their ``lang`` says. Without
    labelled documents no language can be learned, and only the letters count.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, profiles, carry=COLUMNS[1:]).where(F.col("lang_pred") != language.UNKNOWN)
    if languages:
        found = found.where(F.col("lang_pred").isin(*languages))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Rows are numbered, because several may share an id or have none. Those without an id come last.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.simhash_groups(rows.select(place.alias("doc_id"), "text"), words_each=3, max_bits=2)
    others = stored(groups.where("doc_id.row <> component_id.row").select("doc_id.row"))
    return rows.join(others, "row", "left_anti").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated 200-byte strings out of the texts; documents of which nothing is left go."""
    cut = repeats.cut_repeats(docs, length=200, carry=("lang", "source"), with_text=True)
    left = cut.where("n_removed = 0 or trim(kept) <> ''")
    return left.select("doc_id", F.col("kept").alias("text"), "lang", "source", F.length("kept").cast("long").alias("n_chars"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold benchmark questions."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(_by_text(docs), benchmark))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of 2,048 tokens."""
    return packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text as id, for stages that judge a row by its text alone."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rejected texts. Their hashes are stored first, so that a short list is sent to every task."""
    hashes = stored(rejected.select(F.col("doc_id").alias("text_hash")).distinct())
    kept = docs.select(*COLUMNS, F.xxhash64("text").alias("text_hash")).join(hashes, "text_hash", "left_anti")
    return kept.select(*COLUMNS)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
