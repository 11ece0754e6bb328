"""Exact similarity join of embeddings with pivots.

Vectors are compared by their angle, which is a metric. A few vectors serve as
pivots, and each vector belongs to the cell of its nearest pivot. By the
triangle inequality a vector within the angle r of a member of another cell is
at most 2r further from that cell's pivot than from its own, and at most r
further from it than the cell's furthest member. Only vectors for which both
hold are copied to the cell. Cells with many members are split into blocks. Of
two blocks one sends copies to the other, which counts their links for both.

Clustered vectors are copied to few cells. In many dimensions, evenly spread
vectors are near every cell's border, and the join compares all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import connected_components, stored

BLOCK = 16_384  # members of a cell that one task compares with their neighbours
AT_ONCE = 256  # rows compared with a block at a time
PIVOT_CHOICE = 8  # vectors looked at for each pivot
PENDING = 200_000  # links held before they are reduced to those that connect the same rows


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, without a Python object for each component."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs ``(a, b)`` connect: each id with the smallest id of its group."""
    ids, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[: len(a)], index[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the rows, each the furthest from those before it, so that every cluster gets one."""
    chosen, nearest = [0], rows @ rows[0]
    while len(chosen) < n:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


class _Block:
    """Members of one block, with the links found so far."""

    def __init__(self, number: int, threshold: float) -> None:
        self.number, self.threshold = number, threshold
        self.rows, self.short, self.ids, self.copies, self.counts = None, None, None, None, None
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(self, rows: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Count links between the members and ``rows`` for both, by single precision first and then exactly."""
        found = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, len(rows), AT_ONCE):
            part = rows[start : start + AT_ONCE]
            i, j = np.nonzero(self.short @ part.astype(np.float32).T >= self.threshold - 1e-4)
            exact = [np.einsum("nd,nd->n", self.rows[i[k : k + 65536]], part[j[k : k + 65536]]) for k in range(0, len(i), 65536)]
            j += start
            linked = (np.concatenate([np.zeros(0), *exact]) >= self.threshold) & (self.ids[i] != ids[j])
            i, j = i[linked], j[linked]
            self.counts += np.bincount(i, weights=copies[j], minlength=len(self.ids)).astype(np.int64)
            found += np.bincount(j, weights=self.copies[i], minlength=len(rows)).astype(np.int64)
            self.links.append(_forest(self.ids[i], ids[j]))
        return found

    def add(self, rows: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> None:
        """Take in members, linked with each other and with those before them."""
        earlier = self.compare(rows, ids, copies) if self.rows is not None else 0
        new = _Block(self.number, self.threshold)
        new.rows, new.short, new.ids, new.copies = rows, rows.astype(np.float32), ids, copies
        new.counts = np.zeros(len(ids), dtype=np.int64)
        inner = new.compare(rows, ids, copies)
        self.links += new.links
        for name, more in {"rows": rows, "short": new.short, "ids": ids, "copies": copies, "counts": earlier + inner}.items():
            before = getattr(self, name)
            setattr(self, name, more if before is None else np.concatenate([before, more]))

    def connections(self, at_least: int = 0) -> Iterator[pa.RecordBatch]:
        """Links that connect the same rows as all found so far, once there are more than ``at_least``."""
        if sum(len(a) for a, _ in self.links) > at_least:
            a, b = _forest(*(np.concatenate(ends) for ends in zip(*self.links)))
            self.links = []
            yield _found(a, pa.array(b), pa.nulls(len(a), pa.int64()))


def _found(a: np.ndarray, b: pa.Array, links: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, links], names=["a", "b", "links"])


def _counted(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return _found(ids, pa.nulls(len(ids), pa.int64()), pa.array(counts, pa.int64()))


def _block_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare each block's members with its rows, which come sorted: members first, then visitors.

    Gives rows ``(a, b, NULL)`` that connect linked ids and rows ``(a, NULL, links)`` whose sum is the links of ``a``.
    """
    block = None
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            part = batch.slice(start, stop - start)
            if block is None or block.number != numbers[start]:
                if block is not None and block.ids is not None:
                    yield _counted(block.ids, block.counts)
                    yield from block.connections()
                block = _Block(numbers[start], threshold)
            rows, ids = _unit(_matrix(part.column("embedding"))), part.column("id").to_numpy()
            copies = part.column("copies").to_numpy()
            visits = part.column("visits").to_numpy(zero_copy_only=False)
            if not visits.all():
                block.add(rows[~visits], ids[~visits], copies[~visits])
            if visits.any() and block.ids is not None:
                counts = block.compare(rows[visits], ids[visits], copies[visits])
                yield _counted(ids[visits][counts > 0], counts[counts > 0])
            yield from block.connections(PENDING)
    if block is not None and block.ids is not None:
        yield _counted(block.ids, block.counts)
        yield from block.connections()


def _angles(vectors: pa.Array, pivots: np.ndarray | None) -> np.ndarray:
    """Angle of each vector to each pivot. Vectors of a length without a pivot form one cell, at no distance."""
    if pivots is None:
        return np.zeros((len(vectors), 1))
    return np.arccos(np.clip(_unit(_matrix(vectors)) @ pivots.T, -1, 1))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of a batch whose vectors have one length, at most 1,024 rows each."""
    lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        for start in range(0, len(own), 1_024):
            yield n, batch.take(pa.array(own[start : start + 1_024]))


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, max_pivots: int = 1_024) -> DataFrame:
    """Links and groups: ``vectors(vec_id, embedding)`` to ``(vec_id, n_links, component_id)``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``
    (above 0) in double precision, and ``component_id`` is the smallest
    ``vec_id`` reachable over such links. Equal vectors are compared once.
    Vectors that are NULL, empty or zero, or that hold NULL or non-finite
    components, link with nothing, and so do vectors of different lengths.
    ``vec_id`` must be an integer. A row whose ``vec_id`` is NULL links like any
    other; ``component_id`` is NULL if no row of the group has an id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn("usable", usable)
    distinct = stored(
        rows.where("usable")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    size = distinct.count()
    wanted = max(1, min(max_pivots, size // BLOCK))
    sample = distinct.orderBy(F.xxhash64("id")).limit(wanted * PIVOT_CHOICE).select("embedding")
    by_length: dict[int, list] = {}
    for row in sample.collect():
        by_length.setdefault(len(row.embedding), []).append(row.embedding)
    pivots = {n: _far_apart(_unit(np.array(found)), -(-len(found) // PIVOT_CHOICE)) for n, found in by_length.items()}
    angle = math.acos(min(threshold, 1.0)) + 1e-6

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find each vector's own cell and its angle to the pivot."""
        for batch in batches:
            for n, part in _by_length(batch):
                angles = _angles(part.column("embedding"), pivots.get(n))
                cells = angles.argmin(axis=1) + n * max_pivots
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(angles.min(axis=1)), *part.columns],
                    names=["cell", "angle", "id", "copies", "embedding"],
                )

    kind = dict(vectors.dtypes)["embedding"]
    own_row = f"id long, copies long, embedding {kind}"
    settled = stored(
        distinct.select("id", "copies", "embedding").mapInArrow(settle, f"cell long, angle double, {own_row}")
    )
    cells: dict[int, list] = {}  # by vector length: cell, radius, first block and number of blocks
    total = 0
    sizes = settled.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("*").alias("members"))
    for row in sizes.orderBy("cell").collect():  # one row for each pivot and vector length
        blocks = -(-row.members // BLOCK)
        cells.setdefault(row.cell // max_pivots, []).append((row.cell % max_pivots, row.radius, total, blocks))
        total += blocks

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the blocks that each vector must be compared in, its own included."""
        for batch in batches:
            for n, part in _by_length(batch):
                cell, radius, first, blocks = (np.array(column) for column in zip(*cells[n]))
                angles = _angles(part.column("embedding"), pivots.get(n))[:, cell]
                nearest = part.column("angle").to_numpy()[:, None]
                near = (angles <= nearest + 2 * angle) & (angles <= radius + angle)
                ids = part.column("id").to_numpy()
                at = np.searchsorted(cell, part.column("cell").to_numpy() % max_pivots)
                home = first[at] + (ids + (ids >> 33)) % blocks[at]
                near[np.arange(len(ids)), at] = True
                block = np.arange(first[0], first[-1] + blocks[-1])
                # Of two blocks the lower one sends if their numbers are both odd or both even, else the higher one.
                sends = (home[:, None] < block) ^ ((home[:, None] + block) % 2 == 1)
                chosen = np.repeat(near, blocks, axis=1) & sends | (home[:, None] == block)
                ends = np.append(0, np.cumsum(chosen.sum(axis=1))).astype(np.int32)
                targets = pa.ListArray.from_arrays(pa.array(ends), pa.array(block[np.nonzero(chosen)[1]], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home, pa.int64()), targets, *(part.column(c) for c in ("id", "copies", "embedding"))],
                    names=["home", "blocks", "id", "copies", "embedding"],
                )

    spread = settled.mapInArrow(visit, f"home long, blocks array<long>, {own_row}").select(
        F.explode("blocks").alias("block"), "home", "id", "copies", "embedding"
    )
    compared = stored(
        spread.select("block", (F.col("block") != F.col("home")).alias("visits"), "id", "copies", "embedding")
        .repartition("block")
        .sortWithinPartitions("block", "visits")
        .mapInArrow(lambda batches: _block_links(batches, threshold), "a long, b long, links long")
    )

    roots = connected_components(compared.where("b is not null").select("a", "b"))
    grouped = distinct.join(roots.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "id"))
    firsts = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")))
    counts = compared.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = stored(grouped.join(firsts, "root").join(counts, "id").select("embedding", "copies", "links", "component_id"))
    linked = (
        rows.where("usable")
        .join(named, "embedding")
        .select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone)
