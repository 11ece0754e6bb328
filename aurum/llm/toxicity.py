"""Toxicity scores from a linear-chain conditional random field over words.

Documents carry labels, words do not. Words and word beginnings that occur in
a clearly larger share of the toxic training documents than of the others form
a lexicon with levels of association. Lexicon words of toxic documents are the
labelled tokens from which the field learns to tag, by the level of a word and
the tag of the word before. Forward-backward marginals then give each word's
probability of being toxic. Their sum gives a document's score, and words
above one half are its offending spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import stored, texts

WORD = re.compile(r"[^\W_]+")
STEMS = (5, 6, 7)  # lengths of the word beginnings in the lexicon, beside whole words
LEVELS = 6  # level 0: not in the lexicon
CONTEXT = 8  # words outside the lexicon that are kept before each lexicon word in the training sequences
CHAIN = 64  # words in one training sequence
WORDS_KEPT = 250_000  # the first words met, which include the frequent ones


@dataclass
class ToxicityModel:
    """The lexicon (stem to level), the field's weights and the document calibration."""

    lexicon: dict[str, int]
    emission: np.ndarray  # (LEVELS, 2)
    transition: np.ndarray  # (2, 2)
    calibration: np.ndarray  # weights of log(1 + toxic words), log(1 + words) and 1

    def document_score(self, toxic_words: float, words: int) -> float:
        z = float(np.dot(self.calibration, (math.log1p(toxic_words), math.log1p(words), 1.0)))
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def stems(word: str) -> set[str]:
    """The lower-case word and its beginnings; a beginning ends with a dash."""
    low = word.lower()
    return {low, *(f"{low[:n]}-" for n in STEMS if len(low) > n)}


class _Levels(dict):
    """Level of each word, looked up by its stems when first met."""

    def __init__(self, lexicon: dict[str, int]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        level = max(self.lexicon.get(s, 0) for s in stems(word))
        if len(self) < WORDS_KEPT and len(word) <= 64:
            self[word] = level
        return level


def lexicon_hits(text: str | None, levels: _Levels) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words, places of the lexicon words, and their levels."""
    found = np.fromiter(map(levels.__getitem__, WORD.findall(text or "")), dtype=np.int8)
    places = np.flatnonzero(found)
    return len(found), places, found[places]


def _runs(move: np.ndarray, step: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``move`` times ``step`` to the power of each length, up to a factor, by repeated squaring."""
    out = np.repeat(move[None], len(lengths), axis=0)
    left = lengths.copy()
    while left.any():
        out = np.where((left & 1)[:, None, None] == 1, out @ step, out)
        out /= out.sum(axis=(1, 2), keepdims=True)
        step = step @ step
        step /= step.sum()
        left >>= 1
    return out


def marginals(places: np.ndarray, levels: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each lexicon word, by forward-backward.

    The words between two lexicon words all have level 0, so a power of one
    matrix stands for the whole run.
    """
    n = len(levels)
    move = np.exp(transition)
    between = _runs(move, np.exp(emission[0])[:, None] * move, np.diff(places, prepend=-1) - 1)
    weight = np.exp(emission)[levels]
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    state = np.array([1.0, 0.0])
    for i in range(n):
        state = (state @ between[i]) * weight[i]
        state /= state.sum()
        forward[i] = state
    for i in range(n - 2, -1, -1):
        state = between[i + 1] @ (weight[i + 1] * backward[i + 1])
        backward[i] = state / state.sum()
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def fit_field(levels: np.ndarray, tags: np.ndarray, passes: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Field weights from tagged sequences, both ``(sequences, words)``, by gradient ascent.

    The gradient of the conditional likelihood is the count of each feature
    less its expected count under forward-backward marginals.
    """
    size, length = levels.shape
    emission, transition = np.zeros((LEVELS, 2)), np.zeros((2, 2))
    one = np.eye(2)[tags]
    seen = np.stack([one[levels == k].sum(axis=0) for k in range(LEVELS)])
    moved = np.einsum("ntx,nty->xy", one[:, :-1], one[:, 1:])
    for _ in range(passes):
        weight, move = np.exp(emission)[levels], np.exp(transition)
        forward, backward = np.empty((size, length, 2)), np.ones((size, length, 2))
        state = weight[:, 0]
        for t in range(length):
            state = (state @ move) * weight[:, t] if t else state
            state = forward[:, t] = state / state.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            state = (weight[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = state / state.sum(axis=1, keepdims=True)
        node = forward * backward
        node /= node.sum(axis=2, keepdims=True)
        pair = forward[:, :-1, :, None] * move * (weight * backward)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        expected = np.stack([node[levels == k].sum(axis=0) for k in range(LEVELS)])
        scale = 1 + seen.sum(axis=1, keepdims=True)
        emission += 2 * (seen - expected - 0.01 * emission) / scale
        transition += 2 * (moved - pair.sum(axis=(0, 1)) - 0.01 * transition) / (1 + moved.sum(axis=1, keepdims=True))
    return emission, transition


def fit_calibration(toxic_words: np.ndarray, words: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the document label on its expected toxic words and its length."""
    x = np.stack([np.log1p(toxic_words), np.log1p(words), np.ones(len(labels))], axis=1)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * w)
    return w


def learn_toxicity(labelled: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> ToxicityModel:
    """Fit the model on ``labelled(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``max_rows`` labelled documents are used, those first by a hash of
    their id. One half of them gives the lexicon, the other half the field
    and the calibration. Rows with a NULL label are ignored; a document with
    several labels counts as toxic if one of them is 1. Without toxic
    documents every score is near 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    rows = stored(texts(labelled, "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", half))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                own = sorted(set().union(*map(stems, set(WORD.findall(text or "")))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.string()), pa.array([int(toxic == 1)] * len(own), pa.int64())],
                    names=["stem", "toxic"],
                )

    first = rows.where("half = 0")
    toxic_docs, all_docs = first.agg(F.coalesce(F.sum(F.expr("int(toxic = 1)")), F.lit(0)), F.count("*")).first()
    a, b = F.col("toxic") + 0.5, F.col("docs") - F.col("toxic") + 0.5
    ratio = F.log(a / (toxic_docs + 1.0)) - F.log(b / (all_docs - toxic_docs + 1.0))
    found = (
        first.mapInArrow(count, "stem string, toxic long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
        .where(F.col("toxic") >= max(2, min(6, toxic_docs // 20)))
        .withColumn("strength", ratio - F.sqrt(1 / a + 1 / b))
        .where("strength > 0.8")
        .collect()  # words of at most max_rows texts
    )
    lexicon = {r.stem: min(LEVELS - 1, 1 + int((r.strength - 0.8) / 0.9)) for r in found}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels(lexicon)
        for batch in batches:
            own = [lexicon_hits(text, levels) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic").cast(pa.int64()),
                    pa.array([n for n, _, _ in own], pa.int64()),
                    pa.array([p for _, p, _ in own], pa.list_(pa.int64())),
                    pa.array([v for _, _, v in own], pa.list_(pa.int8())),
                ],
                names=["toxic", "words", "places", "levels"],
            )

    kind = "toxic long, words long, places array<long>, levels array<tinyint>"
    second = rows.where("half = 1").mapInArrow(hits, kind).collect()
    return _fit(lexicon, sorted(second))


def _fit(lexicon: dict[str, int], docs: list) -> ToxicityModel:
    truth = np.array([float(d.toxic == 1) for d in docs])
    streams, tags = [np.zeros(CONTEXT, dtype=int)], [np.zeros(CONTEXT, dtype=int)]
    for d, y in zip(docs, truth):
        for gap, level in zip(np.diff(d.places, prepend=-1 - CONTEXT), d.levels):
            run = min(int(gap) - 1, CONTEXT)
            streams.append(np.array([0] * run + [level]))
            tags.append(np.array([0] * run + [int(y)]))
    stream, tag = np.concatenate(streams), np.concatenate(tags)
    pad = -len(stream) % CHAIN
    emission, transition = fit_field(
        np.pad(stream, (0, pad)).reshape(-1, CHAIN), np.pad(tag, (0, pad)).reshape(-1, CHAIN)
    )
    if not truth.any():
        return ToxicityModel({}, emission, transition, np.array([0.0, 0.0, -5.0]))
    expected = [marginals(np.array(d.places), np.array(d.levels), emission, transition).sum() if d.levels else 0.0 for d in docs]
    calibration = fit_calibration(np.array(expected), np.array([d.words for d in docs], dtype=float), truth)
    return ToxicityModel(lexicon, emission, transition, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``docs(doc_id, text)`` to ``(doc_id, score, toxic_words, spans)``.

    ``toxic_words`` is the expected number of toxic words, ``spans`` holds the
    character offsets of words that are more likely toxic than not. NULL and
    empty texts get the score of a text without words.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels(model.lexicon)
        for batch in batches:
            scores, sums, spans = [], [], []
            for text in batch.column("text").to_pylist():
                words, places, own = lexicon_hits(text, levels)
                chance = marginals(places, own, model.emission, model.transition) if len(own) else np.zeros(0)
                bad = set(places[chance > 0.5].tolist())
                found = [m.span() for i, m in enumerate(WORD.finditer(text)) if i in bad] if bad else []
                scores.append(model.document_score(float(chance.sum()), words))
                sums.append(float(chance.sum()))
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(scores, pa.float64()),
                    pa.array(sums, pa.float64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "score", "toxic_words", "spans"],
            )

    return texts(docs, "doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, toxic_words double, spans array<struct<start: long, end: long>>"
    )
