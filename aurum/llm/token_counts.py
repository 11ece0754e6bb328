"""Token counts through a cache keyed by content and tokenizer digests.

The cache is a Parquet table ``(content, tokenizer, n_tokens)``. Texts are
joined to it by the digest of their content and of the tokenizer file. Only
distinct texts that miss are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import stored, texts

CACHE_TYPE = "content string, tokenizer string, n_tokens long"
WORDS_KEPT = 250_000  # the first words met, which include the frequent ones


@cache
def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file: another version never reads this one's counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class _WordCounts(dict):
    """Tokens of each word that follows a space, encoded when first met."""

    def __init__(self, count):
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(word)
        if len(self) < WORDS_KEPT and len(word) <= 64:
            self[word] = found
        return found


class PieceCounter:
    """Counts tokens as sentencepiece does, one word at a time where that is exact.

    When no piece of the vocabulary has a word mark after another character,
    no merge crosses the space before a word. A text's count is then the sum
    over its words. Texts with runs of spaces or word marks are encoded whole.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.by_word = self.by_word and model.encode("ﬁ ½ a") == [
            i for word in ("ﬁ", "½", "a") for i in model.encode(word)
        ]
        self.whole = lambda text: len(model.encode(text, num_threads=1))
        self.words = _WordCounts(self.whole)

    def __call__(self, text: str) -> int:
        if not self.by_word or "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return self.whole(text)
        return sum(map(self.words.__getitem__, text.split(" "))) if text else 0


class JsonCounter:
    """Counts tokens as the tokenizers library does, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()

    def __call__(self, text: str) -> int:
        return len(self.model.encode(text, add_special_tokens=False).ids)


@cache
def token_counter(path: str) -> PieceCounter | JsonCounter:
    """The counter for a tokenizer file, kept for the life of a worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceCounter(path) if path.endswith(".model") else JsonCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Tokens of every text: ``docs(doc_id, text)`` to ``(doc_id, n_bytes, n_tokens)``.

    NULL texts count as empty. ``tokenizer_path`` must be readable on every
    executor. ``cache_path`` is a Parquet table; it is created if missing, and
    misses are appended to it. Texts are joined by SHA-256 of their UTF-8
    bytes, so copies are encoded once. A run that stops before the append
    leaves the cache as it was; a repeated append only adds equal rows.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(tokenizer_path)
    text = F.coalesce("text", F.lit("")).alias("text")
    keyed = texts(docs, "doc_id", text).withColumn("content", F.sha2(F.col("text").cast("binary"), 256))

    spark.createDataFrame([], CACHE_TYPE).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_TYPE).parquet(cache_path)
    known = known.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")
    digests = stored(keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")))
    hits = stored(known.join(digests.select("content").distinct(), "content", "left_semi").distinct())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = token_counter(tokenizer_path)
            found = [count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(found, pa.int64())], names=["content", "n_tokens"]
            )

    misses = keyed.select("content", "text").join(hits, "content", "left_anti").dropDuplicates(["content"])
    counted = stored(misses.mapInArrow(encode, "content string, n_tokens long"))
    counted.select("content", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    counts = stored(hits.union(counted))
    return digests.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
