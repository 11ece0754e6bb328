"""Judge addresses by rules, and by character models learned from what the rules decide.

Two Markov models give the probability of each character after up to three
before it: one learned from allowed addresses, one from blocked ones. Longer
contexts lean on shorter ones where they were seen rarely. An address outside
the rules is allowed if its mean log-likelihood ratio reaches a threshold that
was calibrated on addresses left out of the counts.

Characters are reduced to 40 symbols. A model is therefore a table of 40^4
numbers, whatever the number of addresses it was counted from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Symbol 0 ends an address, 1 is any digit and 39 any other byte.
SYMBOLS = "\n0abcdefghijklmnopqrstuvwxyz./-_?=&%:~+"
N = len(SYMBOLS) + 1
LONGEST = 4  # characters of the longest context and the one after it
BINS = 200  # calibration steps for each bit of the mean ratio

_SYMBOL = np.full(256, N - 1, dtype=np.int64)
_SYMBOL[np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)] = np.arange(N - 1)
_SYMBOL[np.arange(ord("0"), ord("9") + 1)] = 1
_SYMBOL[np.arange(ord("A"), ord("Z") + 1)] = _SYMBOL[np.arange(ord("a"), ord("z") + 1)]


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratio of allowed to blocked (in bits) for each character after three others."""

    ratios: np.ndarray
    threshold: float


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of an address; both empty if it is NULL or has no ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, bool]]) -> Column:
    """The longest of ``rules(host, path, allowed)`` that fits, as a struct of ``rule`` and ``allowed``, else NULL.

    A rule fits its host and all hosts below it, where the path starts with the
    rule's. The list becomes part of the plan, so it should stay short.
    """
    found = F.lit(None).cast("struct<rule: string, allowed: boolean>")
    for rule_host, start, allowed in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(allowed).alias("allowed"))).otherwise(found)
    return found


def _line(host: Column, path: Column) -> Column:
    return F.concat(F.translate(F.concat(host, path), "\n", " "), F.lit("\n"))


def _sequences(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of each character with the three before it, and where each address starts."""
    offsets = np.frombuffer(lines.buffers()[1], dtype=np.int32)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    symbol = _SYMBOL[data]
    code, before = symbol.copy(), np.ones(len(symbol), dtype=bool)
    for back in range(1, LONGEST):
        previous = np.zeros_like(symbol)
        previous[back:] = symbol[:-back]
        before &= previous > 0  # nothing from beyond the start of the address
        code += np.where(before, previous, 0) * N**back
    return code, offsets[:-1] - offsets[0]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Witten-Bell smoothing: each context is mixed with the next shorter one, by its number of different followers."""
    counts = counts.reshape((N,) * LONGEST)
    p = np.full(N, 1 / N)
    for order in range(LONGEST):
        seen = counts.sum(axis=tuple(range(LONGEST - 1 - order)))
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        p = np.where(total > 0, (seen + kinds * p) / np.maximum(total + kinds, 1), p)
    return np.log2(p).ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, N**LONGEST), dtype=np.int64)
    for batch in batches:
        allowed = batch.column("allowed").to_numpy(zero_copy_only=False).astype(bool)
        for kind in (False, True):
            code, _ = _sequences(batch.column("line").filter(pa.array(allowed == kind)))
            found, times = np.unique(code, return_counts=True)
            totals[int(kind), found] += times
    kind, code = np.nonzero(totals)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kind.astype(bool)), pa.array(code), pa.array(totals[kind, code])], names=["allowed", "code", "times"]
    )


def mean_ratios(lines: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each line's characters."""
    if not len(lines):
        return np.zeros(0)
    code, starts = _sequences(lines)
    return np.add.reduceat(ratios[code], starts) / np.diff(starts, append=len(code))


def _with_ratio(df: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Replace the column ``line`` of ``df`` by its mean ``log_ratio``."""
    kept = [c for c in df.columns if c != "line"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = pa.array(mean_ratios(batch.column("line"), ratios))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), means], names=[*kept, "log_ratio"])

    return df.mapInArrow(run, T.StructType([df.schema[c] for c in kept]).add("log_ratio", "double"))


def learn_urls(labelled: DataFrame) -> UrlModel | None:
    """Learn from ``labelled(host, path, allowed)``; None unless it holds both kinds.

    Each address counts once. One in five, chosen by hash, calibrates the
    threshold: the one that tells best between the two kinds, each with half the
    weight. Without such addresses of both kinds it is 0.
    """
    urls = labelled.where(F.col("allowed").isNotNull() & (F.concat("host", "path") != ""))
    urls = urls.select(_line(F.col("host"), F.col("path")).alias("line"), "allowed").distinct()
    held_out = F.pmod(F.xxhash64("line"), F.lit(5)) == 0
    counted = urls.where(~held_out).mapInArrow(_count, "allowed boolean, code long, times long")
    counts = np.zeros((2, N**LONGEST), dtype=np.int64)
    for row in counted.groupBy("allowed", "code").agg(F.sum("times")).toLocalIterator():  # at most 2 x 40^4 rows
        counts[int(row[0]), row[1]] = row[2]
    if not counts.any(axis=1).all():
        return None
    ratios = _log_probabilities(counts[1]) - _log_probabilities(counts[0])

    scored = _with_ratio(urls.where(held_out), ratios).groupBy(F.round(F.col("log_ratio") * BINS).cast("int").alias("bin"))
    steps = scored.agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).orderBy("bin").collect()
    good, bad = (np.array([row[i] for row in steps], dtype=float) for i in (1, 2))
    if not good.sum() or not bad.sum():
        return UrlModel(ratios, 0.0)
    # Told apart if everything from step i on is allowed; the threshold lies midway to the step before.
    right = np.cumsum(good[::-1])[::-1] / good.sum() + np.append(0, np.cumsum(bad))[:-1] / bad.sum()
    best = int(right.argmax())
    edges = [row[0] for row in steps[max(best - 1, 0) : best + 1]]
    return UrlModel(ratios, sum(edges) / len(edges) / BINS)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, bool]]) -> DataFrame:
    """Judge the addresses of ``pages(page_id, url)`` by ``rules(host, path, allowed)`` and the models.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``allowed``
    and the ``log_ratio`` behind decisions without a rule. Rows without an
    address, and all rows without a rule if the rules don't decide addresses of
    both kinds, are allowed. Every row returns once, repeated ones too.
    """
    host, path = address_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "host", "path", "found.rule", "found.allowed")
    model = learn_urls(urls.select("host", "path", "allowed"))
    if model is None:
        return urls.select(
            "page_id", "host", "path", "rule", F.coalesce("allowed", F.lit(True)).alias("allowed"), F.lit(0.0).alias("log_ratio")
        )
    scored = _with_ratio(urls.withColumn("line", _line(F.col("host"), F.col("path"))), model.ratios)
    passes = (F.col("log_ratio") >= model.threshold) | (F.concat("host", "path") == "")
    return scored.withColumn("allowed", F.coalesce("allowed", passes))
