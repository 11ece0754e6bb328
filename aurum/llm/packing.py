"""Pack tokenized documents into fixed-length training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and attention cost (the
sum of squared document lengths). Pieces are placed from the longest down.
Each goes to the open sequence that can hold it under every constraint and
whose residual capacities suit it best: either those that leave the smallest
weighted norm, or those with the largest weighted dot-product with the piece.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import stored, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHARD = 4_096  # pieces that one task packs together
WORDS_KEPT = 250_000  # the first words met, which include the frequent ones
_LOOSE_SPACE = re.compile(r" \s|\s ")
_RARE = re.compile("[^\x00-ɏ -₿]")  # scripts in which Unicode versions may differ


@dataclass(frozen=True)
class Capacities:
    """Limits of one sequence and the weight of each in the choice of a sequence."""

    tokens: int = 2_048
    documents: int = 2_048
    attention: int = 2_048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class _WordIds(dict):
    """Token ids, as little-endian bytes, of each word that follows a space."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self.encode(f" {word}")
        if len(self) < WORDS_KEPT and len(word) <= 64:
            self[word] = found
        return found


class ByteEncoder:
    """Token ids of a byte-level BPE from a tokenizers file, as little-endian unsigned 32-bit numbers.

    Merges never cross the space before a word, so ids are kept for each word.
    Texts with special tokens or rarer scripts go to the tokenizers library whole.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Byte-level vocabularies write each byte as a printable character.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special
        }
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = _WordIds(self._ordinary)

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        return library

    def _ordinary(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special) or (not text.isascii() and _RARE.search(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if _LOOSE_SPACE.search(text):
            return self._ordinary(text)
        first, *others = text.split(" ")
        return self._ordinary(first) + b"".join(map(self.words.__getitem__, others))


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder for a tokenizer file, kept for the life of a worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = 2_048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut what is longer than ``tokens``.

    Every document ends with ``end_id``. All pieces of a long document but the
    first are full. Gives ``(doc_id, piece, start, length, ids_crc32)``.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    stop = start + ((total - start - 1) % tokens + 1)
                    rows.append(row)
                    found.append((piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, piece = stop, piece + 1
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return texts(docs, "doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, limits: Capacities, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must fall or stay equal."""
    capacity = np.array([limits.tokens, limits.documents, limits.attention], dtype=float)
    weights = np.array(limits.weights)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    residual, number, opened = np.empty((0, 3)), np.empty(0, dtype=np.int64), 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1, length * length], dtype=float)
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities")
        fits = np.flatnonzero((residual >= need).all(axis=1))
        if len(fits):
            left = residual[fits] / capacity
            if rule == "norm":
                best = fits[np.argmin(((left - need / capacity) ** 2) @ weights)]
            else:
                best = fits[np.argmax(left @ (weights * need / capacity))]
            sequence[i], offset[i] = number[best], limits.tokens - residual[best, 0]
            residual[best] -= need
        else:
            sequence[i], offset[i] = opened, 0
            left = capacity - need
            if (left > 0).all():
                residual, number = np.vstack([residual, left]), np.append(number, opened)
            opened += 1
        if i % 256 == 255:
            room = (residual > 0).all(axis=1)
            residual, number = residual[room], number[room]
    return sequence, offset


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, limits: Capacities = Capacities(), rule: str = "norm"
) -> DataFrame:
    """Place every piece of every document: one row per piece with ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into shards of about 4,096, each packed by one
    task, which costs at most about one unfilled sequence for each shard. NULL
    and empty texts are documents of one token. ``rule`` is ``norm`` or ``dot``.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, limits.tokens))
    shards = -(-pieces.count() // SHARD) or 1
    kind = dict(docs.dtypes)["doc_id"]

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), limits, rule)
        return rows.drop(columns="shard").assign(sequence_id=(int(key[0]) << 24) + sequence, offset=offset)

    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    return sharded.repartition(shards, "shard").groupBy("shard").applyInPandas(
        pack,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
