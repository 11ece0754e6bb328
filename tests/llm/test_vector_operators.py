"""Vector codes and whitening, compared with plain calculations over small rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from aurum.llm import whitening
from aurum.llm.vector_codes import codebooks_digest, compress_vectors
from aurum.llm.whitening import whiten_vectors

ROWS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Lloyd's algorithm on every part position, one row and entry at a time."""
    pieces = x.reshape(len(x), parts, -1)
    books = [pieces[:entries, p].copy() for p in range(parts)]
    codes = np.zeros((len(x), parts), dtype=int)
    for last in [False] * rounds + [True]:
        for p, book in enumerate(books):
            distance = ((pieces[:, p, None] - book[None]) ** 2).sum(axis=2)
            codes[:, p] = distance.argmin(axis=1)
            if not last:
                for e in range(len(book)):
                    if (codes[:, p] == e).any():
                        book[e] = pieces[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    errors = sum(((pieces[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    return codes, errors, books


@pytest.mark.parametrize("width, clusters, size", [(8, 3, 700), (32, 40, 5000), (64, 0, 300), (16, 5, 40)])
def test_codes_match_plain_lloyd(spark, width, clusters, size):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(size, width)) * 0.1
    if clusters:
        x += rng.normal(size=(clusters, width))[rng.integers(clusters, size=size)]
    x[5:9] = x[4]  # equal rows, also among the first entries
    x = x.astype(np.float32)
    rows = [(i, x[i].tolist(), None, "mine") for i in rng.permutation(size).tolist()]
    coded, books = compress_vectors(spark.createDataFrame(rows, ROWS), parts=8, entries=50)
    codes, errors, expected = plain_codes(np.floor(x.astype(float) * 256).astype(int), 8, 50, 2)
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {i: (codes[i].tolist(), errors[i]) for i in range(size)}
    assert (books == np.array(expected)).all()
    text = ",".join(str(c) for book in expected for entry in book for c in entry)
    assert codebooks_digest(books) == hashlib.sha256(text.encode()).hexdigest()


def test_codes_of_odd_vectors(spark):
    rows = [
        (1, [0.5, 0.25], 1, "x"),
        (1, [0.5, 0.25], 1, "x"),
        (2, None, 1, "x"),
        (3, [float("nan"), 1.0], 1, "x"),
        (4, [None, 1.0], 1, "x"),
        (5, [float("inf"), 1.0], 1, "x"),
        (6, [], 1, "x"),
        (7, [1.0, 2.0, 3.0], None, "x"),
        (8, [3e38, -3e38], None, "x"),
        (None, [0.5, 0.25], None, "x"),
    ]
    coded, _ = compress_vectors(spark.createDataFrame(rows, ROWS), keep=("vec_id", "label"), parts=2, entries=4)
    found = sorted(((r.vec_id, r.code and list(r.code), r.error) for r in coded.collect()), key=str)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert found == sorted(
        [(1, [0, 0], 0), (1, [0, 0], 0), (6, None, None), (7, None, None), (8, [2, 2], 0), (None, [0, 0], 0)], key=str
    )
    empty, books = compress_vectors(spark.createDataFrame([], ROWS))
    assert empty.count() == 0 and books.size == 0


def test_whitening_matches_a_local_decomposition(spark):
    rng = np.random.default_rng(11)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 0.3).astype(np.float32)
    x[7] = x[3]  # repeated vectors count once in the covariance
    rows = [(i, x[i].tolist(), None, "mine") for i in range(400)] + [(3, x[3].tolist(), 1, "mine")]
    rows += [(900, [float("nan")] * 12, 1, "mine"), (901, None, 1, "mine"), (902, [1.0], 1, "mine")]
    found = whiten_vectors(spark.createDataFrame(rows, ROWS)).collect()

    whole = np.floor(x.astype(float) * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    by_place = {}
    for r in found:
        by_place.setdefault((r.vec_id, r.component), []).append(r)
    assert set(by_place) == {(i, k) for i in range(400) for k in (1, 2, 3, 4)} | {(902, None)}
    assert len(by_place[3, 1]) == 2 and by_place[3, 1][0] == by_place[3, 1][1]
    for k in (1, 2, 3, 4):
        expected = (whole - sums / n) @ directions[:, -k] / np.sqrt(variances[-k])
        got = np.array([by_place[i, k][0].whitened for i in range(400)])
        assert np.allclose(got, expected * np.sign(got[0] * expected[0]), atol=1e-9)
        assert by_place[0, k][0].explained == pytest.approx(variances[-k] / variances.sum())
    assert all(by_place[i, 1][0].deviation == ((n * whole[i] - sums) ** 2).sum() for i in range(400))
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9


def test_whitening_with_many_blocks(spark, monkeypatch):
    x = np.random.default_rng(2).normal(size=(500, 6)).astype(np.float32)
    vectors = spark.createDataFrame([(i, x[i].tolist(), None, "") for i in range(500)], ROWS)
    once = {(r.vec_id, r.component): r for r in whiten_vectors(vectors).collect()}
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 8 * 6 * 32)
    again = {(r.vec_id, r.component): r for r in whiten_vectors(vectors).collect()}
    assert once.keys() == again.keys() and len(once) == 2000
    assert all(abs(abs(once[k].whitened) - abs(again[k].whitened)) < 1e-9 for k in once)


def test_whitening_without_variance(spark):
    assert whiten_vectors(spark.createDataFrame([], ROWS)).count() == 0
    same = [(1, [0.5, 0.25], 1, ""), (2, [0.5, 0.25], 1, ""), (None, [0.5, 0.25], 1, "")]
    found = whiten_vectors(spark.createDataFrame(same, ROWS)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in found] == [(1, 1, 0, None), (2, 1, 0, None)] * 3
