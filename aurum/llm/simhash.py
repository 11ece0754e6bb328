"""SimHash near-duplicates: 64-bit fingerprints linked by Hamming distance.

Candidate pairs come from a byte-position inverted index. Fingerprints that
differ in at most k bits differ in at most k of their 8 bytes, so they share
at least 8 - k positional bytes. The 8 positions are dealt into k + 2 blocks;
k changed bytes leave two blocks intact, so a posting list is kept for the
bytes of every two blocks. Pairs in a posting list are tallied for shared
positional bytes, those below the guaranteed minimum are dropped and the rest
are verified by their bits.

Posting lists that many fingerprints share would give all pairs within a
group of near copies. Their members are linked through common neighbours
instead: fingerprints at most 2 bits apart have a value within 1 bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import connected_components, stored, texts

LONGEST_LIST = 100  # posting lists above this length are linked through common neighbours


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    ASCII capitals are lower-cased and words are split at ASCII white space.
    Each run of ``words_each`` words (all words if there are fewer) is hashed;
    a bit is 1 if it is set in more than half of the hashes. No words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[words_each - 1 :] if len(words) >= words_each else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last.tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, fingerprint)``, one row per row."""
    kind = dict(docs.dtypes)["doc_id"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, words_each) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return texts(docs, "doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long")


def similar_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``distinct(fingerprint)`` within ``max_bits`` (0 to 2) bits.

    Every returned pair belongs together, and every pair within the distance
    is connected by returned links, though not always directly.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    nothing = distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    if max_bits == 0:
        return nothing
    blocks = np.array_split(range(8), max_bits + 2)
    masks = [
        int(np.array(sum(0xFF << (8 * int(i)) for i in (*p, *q)), dtype=np.uint64).view(np.int64))
        for p, q in combinations(blocks, 2)
    ]
    value = F.col("fingerprint")
    lists = F.array(*(F.struct(F.lit(i).alias("slot"), value.bitwiseAND(m).alias("bytes")) for i, m in enumerate(masks)))
    postings = distinct.select("fingerprint", F.inline(lists))
    long_lists = stored(postings.groupBy("slot", "bytes").count().where(F.col("count") > LONGEST_LIST))

    short = postings.join(long_lists, ["slot", "bytes"], "left_anti")
    x, y = F.col("a"), F.col("b")
    differing = x.bitwiseXOR(y)
    shared_bytes = sum(
        F.when(differing.bitwiseAND(int(np.array(0xFF << (8 * i), dtype=np.uint64).view(np.int64))) == 0, 1).otherwise(0)
        for i in range(8)
    )
    pairs = (
        short.withColumnRenamed("fingerprint", "a")
        .join(short.withColumnRenamed("fingerprint", "b"), ["slot", "bytes"])
        .where((x < y) & (shared_bytes >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
        .select("a", "b")
    )

    crowded = postings.join(long_lists, ["slot", "bytes"], "left_semi").select("fingerprint").distinct()
    bits = [int(np.array(1 << i, dtype=np.uint64).view(np.int64)) for i in range(64)]
    if max_bits == 2:
        near = [F.struct(F.lit(0).alias("bit"), value.alias("middle"))]
        near += [F.struct(F.lit(0).alias("bit"), value.bitwiseXOR(b).alias("middle")) for b in bits]
    else:
        near = [F.struct(F.lit(i).alias("bit"), value.bitwiseAND(~b).alias("middle")) for i, b in enumerate(bits)]
    middles = (
        crowded.select("fingerprint", F.inline(F.array(*near)))
        .groupBy("bit", "middle")
        .agg(F.collect_list("fingerprint").alias("members"))  # at most 65 lie within 1 bit of a value
        .where("size(members) > 1")
    )
    through = middles.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs.union(through)


def simhash_groups(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups: ``docs(doc_id, text)`` to ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits, the document's own included.
    Equal fingerprints are compared once, however many texts share them. NULL,
    empty and blank texts have fingerprint 0 and are linked like any other.
    """
    signed = stored(fingerprints(docs, words_each))
    firsts = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(firsts.select("fingerprint"), max_bits))
    rooted = stored(
        firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    groups = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = stored(rooted.join(groups, "root").select("fingerprint", "component_id"))
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
