"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds
its letters by multiplication after rotating them by their place, a text's
vector bundles (adds) the vectors of its trigrams, and a language's prototype
bundles the texts labelled with it. A text gets the language whose prototype
is nearest by cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import texts

UNKNOWN = "und"
SYMBOLS = 64  # word gap, 26 ASCII letters, and 37 classes shared by all other letters
_LETTER = re.compile(r"[^\W\d_]")


def _symbols() -> np.ndarray:
    """Symbol of every UTF-16 unit: 0 for what is no letter, else 1 to SYMBOLS - 1."""
    units = np.arange(0x10000)
    table = np.where(units < 0x80, 0, 27 + units % (SYMBOLS - 27))
    table[[i for i in range(0x80, 0x10000) if not chr(i).isalpha() and not 0xD800 <= i < 0xE000]] = 0
    for i in range(26):
        table[[0x41 + i, 0x61 + i]] = 1 + i
    for upper in range(0xC0, 0x180):  # accented capitals share the symbol of the small letter
        lower = chr(upper).lower()
        if len(lower) == 1 and table[upper]:
            table[upper] = table[ord(lower)]
    return table.astype(np.int32)


_SYMBOL_OF = _symbols()


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigram codes of a whole text and their counts; word gaps count as one symbol."""
    units = np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), dtype="<u2")
    s = _SYMBOL_OF[units]
    s = s[(s > 0) | (np.concatenate(([0], s[:-1])) > 0)] if len(s) else s
    if len(s) < 3:
        s = np.concatenate(([0], s, [0, 0]))[: max(3, len(s) + 2)]
    return np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)


class TrigramVectors:
    """Trigram vectors, each built when first needed and kept (at most SYMBOLS ** 3)."""

    def __init__(self, dimensions: int, seed: int):
        signs = np.random.default_rng(seed).integers(0, 2, size=(SYMBOLS, dimensions), dtype=np.int8)
        self.letters = signs * np.int8(2) - np.int8(1)
        self.built = np.zeros(SYMBOLS**3, dtype=bool)
        self.vectors = np.zeros((SYMBOLS**3, dimensions), dtype=np.int8)

    def bundle(self, text: str | None) -> np.ndarray:
        """The text's vector: the sum of its trigrams' vectors."""
        codes, counts = trigram_counts(text)
        new = codes[~self.built[codes]]
        if len(new):
            first, second, third = new // SYMBOLS**2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
            rotated = [np.roll(self.letters, k, axis=1) for k in (2, 1)]
            self.vectors[new] = rotated[0][first] * rotated[1][second] * self.letters[third]
            self.built[new] = True
        return counts.astype(np.float32) @ self.vectors[codes].astype(np.float32)


def has_letter(text: str | None) -> bool:
    found = _LETTER.search(text or "")
    return bool(found) and (found.group().isalpha() or any(map(str.isalpha, text)))


def learn_profiles(
    labelled: DataFrame, max_rows: int = 20_000, dimensions: int = 512, seed: int = 7
) -> dict[str, list[float]]:
    """Language prototypes from ``labelled(doc_id, text, lang)``.

    Rows without text or language are ignored. About ``max_rows`` rows are
    used, chosen by a hash of ``doc_id``, so training costs the same on any
    table. Every text counts alike, whatever its length. Only the summed
    vectors, ``dimensions`` numbers for each language, reach the driver.
    """
    rows = texts(labelled, "doc_id", "text", "lang").where("text is not null and lang is not null")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_rows)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = TrigramVectors(dimensions, seed)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if has_letter(text):
                    vector = trigrams.bundle(text)
                    unit = np.rint(vector * (1e6 / max(np.linalg.norm(vector), 1e-9))).astype(np.int64)
                    sums[lang] = sums.get(lang, 0) + unit
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(range(dimensions), pa.int32()), pa.array(vector)],
                names=["lang", "place", "value"],
            )

    parts = rows.mapInArrow(bundle, "lang string, place int, value long")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()
    profiles: dict[str, list[float]] = {}
    for lang, place, value in sorted(sums):
        profiles.setdefault(lang, [0.0] * dimensions)[place] = float(value)
    return profiles


def identify_language(
    docs: DataFrame, profiles: dict[str, list[float]], seed: int = 7, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Nearest language of each text: ``docs(doc_id, text)`` to ``(doc_id, lang_pred, score)`` and the columns ``carry``.

    ``score`` is the cosine with the nearest prototype, not below 0. A text
    that is NULL or holds no letter is ``und`` with score 0, as is every text
    when no profile was learned. Ties go to the language first in the alphabet.
    """
    kinds = dict(docs.dtypes)
    own = ("doc_id", *carry)
    languages = sorted(profiles)
    learned = np.array([profiles[x] for x in languages], dtype=np.float64)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prototypes = learned if languages else np.zeros((0, 1))
        prototypes = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
        trigrams = TrigramVectors(prototypes.shape[1], seed) if languages else None
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if not languages or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                vector = trigrams.bundle(text)
                near = prototypes @ vector / max(np.linalg.norm(vector), 1e-9)
                best = int(np.argmax(near))
                names.append(languages[best])
                scores.append(float(min(max(near[best], 0.0), 1.0)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*own, "lang_pred", "score"],
            )

    sent = texts(docs, *dict.fromkeys(["doc_id", "text", *carry]))
    returned = ", ".join(f"`{c}` {kinds[c]}" for c in own)
    return sent.mapInArrow(identify, f"{returned}, lang_pred string, score double")
