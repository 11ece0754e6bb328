"""Compress vectors to one byte for each part, with a dual-tree form of Lloyd's algorithm.

Every vector is cut into parts, and each part position has its own codebook.
Blocks of rows are stored with one balanced tree for each part position, whose
nodes hold the box and the sum of their parts. A second tree covers the
codebook. Both are walked together: a codebook node whose least distance to a
node of rows exceeds another's greatest distance is dropped for all its rows.
Where one entry is left, the node's stored sum is added to it as a whole. Rows
of leaves with several entries left are compared one by one. All arithmetic is
on integers, so the result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.llm.shared import finite_vector, scaled_vector, stored

BLOCK = 2_048  # rows under one set of trees
LEAF = 16  # rows of a tree's leaf
BLOCKS_AT_ONCE = 8  # blocks sent to Python together

Levels = list[tuple[np.ndarray, np.ndarray]]  # lower and upper corners of the nodes, from the root to the leaves


@contextmanager
def _batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in the jobs run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order of ``points`` in the leaves of a balanced tree that halves each node along its widest side.

    Places after the last point repeat the first one, under numbers from ``len(points)`` on.
    """
    levels = max(0, math.ceil(math.log2(len(points) / leaf)))
    padded = np.concatenate([points, np.repeat(points[:1], (leaf << levels) - len(points), axis=0)])
    nodes = np.arange(len(padded))[None, :]
    for _ in range(levels):
        inside = padded[nodes]
        widest = (inside.max(axis=1) - inside.min(axis=1)).argmax(axis=1)
        along = np.take_along_axis(inside, widest[:, None, None], axis=2)[:, :, 0]
        nodes = np.take_along_axis(nodes, along.argsort(axis=1, kind="stable"), axis=1).reshape(2 * len(nodes), -1)
    return nodes.ravel()


def _boxes(cells: np.ndarray) -> Levels:
    """Corners of every node over the leaves ``cells`` (leaf, row, component)."""
    levels = [(cells.min(axis=1), cells.max(axis=1))]
    while len(levels[0][0]) > 1:
        low, high = levels[0]
        levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    return levels


def _split(node: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([2 * node, 2 * node + 1], axis=1).ravel(), np.repeat(other, 2)


def _walk(rows: Levels, entries: Levels) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Walk both trees: nodes with one entry left as (level, nodes, entries), then the undecided leaves and entries."""
    whole = []
    node = entry = np.zeros(1, dtype=np.int64)
    depth, entry_depth = 0, 0
    while True:
        (low, high), (entry_low, entry_high) = rows[depth], entries[entry_depth]
        low, high, entry_low, entry_high = low[node], high[node], entry_low[entry], entry_high[entry]
        least = (np.maximum(np.maximum(low - entry_high, entry_low - high), 0) ** 2).sum(axis=1)
        most = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        bound = np.repeat(np.minimum.reduceat(most, starts), np.diff(starts, append=len(node)))
        node, entry = node[least <= bound], entry[least <= bound]
        if entry_depth == len(entries) - 1:
            single = np.bincount(node)[node] == 1
            whole.append((depth, node[single], entry[single]))
            node, entry = node[~single], entry[~single]
            if depth == len(rows) - 1 or not len(node):
                return whole, node, entry
        else:
            entry, node = _split(entry, node)
            entry_depth += 1
        if depth < len(rows) - 1:
            node, entry = _split(node, entry)
            order = node.argsort(kind="stable")
            node, entry = node[order], entry[order]
            depth += 1


def _nearest_in_leaves(
    cells: np.ndarray, node: np.ndarray, entry: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row of the undecided leaves, the lower number on ties."""
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    distance = ((cells[node] - codebook[entry][:, None, :]) ** 2).sum(axis=2)
    nearest = np.repeat(np.minimum.reduceat(distance, starts), np.diff(starts, append=len(node)), axis=0)
    number = np.where(distance == nearest, entry[:, None], len(codebook))
    return node[starts], np.minimum.reduceat(number, starts)


class _Codebook:
    """A codebook with its tree."""

    def __init__(self, entries: np.ndarray) -> None:
        order = _tree_order(entries, leaf=1)
        self.numbers = np.where(order < len(entries), order, 0)
        self.entries = entries
        self.levels = _boxes(entries[self.numbers][:, None, :])

    def assign(self, cells: np.ndarray, rows: Levels):
        whole, node, entry = _walk(rows, self.levels)
        whole = [(depth, nodes, self.numbers[found]) for depth, nodes, found in whole]
        if not len(node):
            return whole, node, np.zeros((0, cells.shape[1]), dtype=np.int64)
        return whole, *_nearest_in_leaves(cells, node, self.numbers[entry], self.entries)


class _Trees:
    """The trees of one block: for every part position the order of rows, and boxes, sums and sizes of all nodes."""

    def __init__(self, values: np.ndarray, parts: int) -> None:
        self.values = values.reshape(len(values), parts, -1)
        self.orders = np.stack([_tree_order(self.values[:, part], LEAF) for part in range(parts)])
        nodes = []
        for part in range(parts):
            cells, real = self.cells(part)
            levels = [((cells * real).sum(axis=1), real.sum(axis=1))]
            while len(levels[0][0]) > 1:
                levels.insert(0, tuple(a[::2] + a[1::2] for a in levels[0]))
            boxes = _boxes(cells)
            nodes.append(np.concatenate([np.concatenate([*box, *sums], axis=1) for box, sums in zip(boxes, levels)]))
        self.nodes = np.stack(nodes)

    @classmethod
    def read(cls, row: dict, parts: int) -> _Trees:
        found = cls.__new__(cls)
        found.values = np.frombuffer(row["values"], dtype=np.int32).astype(np.int64).reshape(len(row["kept"]), parts, -1)
        found.orders = np.frombuffer(row["orders"], dtype=np.int32).reshape(parts, -1)
        found.nodes = np.frombuffer(row["nodes"], dtype=np.int64).reshape(parts, -1, 3 * found.values.shape[2] + 1)
        return found

    def cells(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows by leaf, and which of them are not fillers."""
        order, size = self.orders[part], len(self.values)
        cells = self.values[np.where(order < size, order, 0), part]
        return cells.reshape(-1, LEAF, cells.shape[1]), (order < size).reshape(-1, LEAF, 1)

    def levels(self, part: int) -> list[np.ndarray]:
        """Nodes of one part position, from the root to the leaves."""
        stops = [(1 << depth) - 1 for depth in range(1, len(self.nodes[part]).bit_length())]
        return np.split(self.nodes[part], stops)


def _sums(trees: _Trees, codebooks: list[_Codebook], totals: np.ndarray) -> None:
    """Add the parts of a block, and their number in the last place, to the totals of their nearest entries."""
    width = trees.values.shape[2]
    for part, codebook in enumerate(codebooks):
        cells, real = trees.cells(part)
        levels = trees.levels(part)
        whole, leaves, nearest = codebook.assign(cells, [(x[:, :width], x[:, width : 2 * width]) for x in levels])
        for depth, nodes, entries in whole:
            np.add.at(totals[part], entries, levels[depth][nodes, 2 * width :])
        rows = np.concatenate([cells[leaves], np.ones((*nearest.shape, 1), dtype=np.int64)], axis=2) * real[leaves]
        np.add.at(totals[part], nearest.ravel(), rows.reshape(-1, width + 1))


def _codes(trees: _Trees, codebooks: list[_Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Entry number of every part of a block, and the squared distances summed over the parts of each row."""
    size, width = len(trees.values), trees.values.shape[2]
    codes, errors = np.zeros((size, len(codebooks)), dtype=np.uint8), np.zeros(size, dtype=np.int64)
    for part, codebook in enumerate(codebooks):
        cells, _ = trees.cells(part)
        levels = [(x[:, :width], x[:, width : 2 * width]) for x in trees.levels(part)]
        whole, leaves, nearest = codebook.assign(cells, levels)
        found = np.zeros(cells.shape[:2], dtype=np.int64)
        for depth, nodes, entries in whole:
            found.reshape(1 << depth, -1)[nodes] = entries[:, None]
        found[leaves] = nearest
        order = trees.orders[part]
        codes[order[order < size], part] = found.ravel()[order < size]
        errors += ((trees.values[:, part] - codebook.entries[codes[:, part]]) ** 2).sum(axis=1)
    return codes, errors


def compress_vectors(
    vectors: DataFrame,
    keep: tuple[str, ...] = ("vec_id",),
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, ...)``, and the codebooks as (part, entry, component).

    Returns the columns ``keep`` with ``code`` (one byte for each part) and
    ``error`` (squared distance to the coded vector, on the integer scale).
    Components x count as floor(``scale`` * x), within 2^24 either way. The
    codebooks start from the ``entries`` vectors (at most 256) with the smallest
    ``vec_id``, and each of ``rounds`` rounds moves every entry to the mean of
    its parts, rounded down. Entries without parts stay.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out. The vector with the smallest ``vec_id`` that can be cut into equal
    parts sets the length. Vectors of other lengths have a NULL code and error.
    Repeated rows are coded each. A row without a ``vec_id`` comes last.
    """
    spark = vectors.sparkSession
    kept = F.struct(*keep).alias("kept")
    rows = vectors.where(finite_vector("embedding")).select(
        kept, F.col("vec_id").alias("first"), scaled_vector("embedding", scale).alias("values")
    )
    ordered = rows.orderBy(F.asc_nulls_last("first"), "values").select("values")
    longest = ordered.where((F.size("values") > 0) & (F.size("values") % parts == 0)).first()
    length = len(longest[0]) if longest else 0
    coded_type = T.StructType([T.StructField("kept", rows.schema["kept"].dataType)]).add("code", "binary").add("error", "long")
    other = rows.where(F.size("values") != length) if length else rows
    uncoded = other.select("kept.*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    if not length:
        return uncoded, np.zeros((parts, 0, 0), dtype=np.int64)
    usable = rows.where(F.size("values") == length)
    seeds = ordered.where(F.size("values") == length).limit(entries).collect()
    codebooks = np.array([row[0] for row in seeds], dtype=np.int64).reshape(len(seeds), parts, -1).swapaxes(0, 1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("values").flatten().to_numpy().reshape(len(batch), -1)
                trees = _Trees(values.astype(np.int64), parts)
                bounds = pa.array([0, len(batch)], pa.int32())
                stored_as = [values.astype(np.int32), trees.orders.astype(np.int32), trees.nodes]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(bounds, batch.column("kept")), *(pa.array([x.tobytes()]) for x in stored_as)],
                    names=["kept", "values", "orders", "nodes"],
                )

    block_type = T.StructType([T.StructField("kept", T.ArrayType(coded_type["kept"].dataType))])
    for name in ("values", "orders", "nodes"):
        block_type = block_type.add(name, "binary")
    with _batches_of(spark, BLOCK):
        blocks = stored(usable.select("kept", "values").mapInArrow(plant, block_type))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Trees]]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("values", "orders", "nodes")}
                members = batch.column("kept")[i].values
                yield members, _Trees.read({"kept": members, **{k: v.as_buffer() for k, v in row.items()}}, parts)

    def sums_of(codebooks: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [_Codebook(book) for book in codebooks]
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
            for _, trees in read(batches):
                _sums(trees, books, totals)
            used = np.flatnonzero(np.repeat(totals[:, :, -1] > 0, totals.shape[2]))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], names=["place", "total"])

        return run

    def codes_of(codebooks: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [_Codebook(book) for book in codebooks]
            for members, trees in read(batches):
                codes, errors = _codes(trees, books)
                ends = pa.py_buffer(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                packed = pa.Array.from_buffers(pa.binary(), len(codes), [None, ends, pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays([members, packed, pa.array(errors)], names=["kept", "code", "error"])

        return run

    with _batches_of(spark, BLOCKS_AT_ONCE):
        for _ in range(rounds):
            partial = blocks.mapInArrow(sums_of(codebooks), "place long, total long")
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
            for place, total in partial.groupBy("place").agg(F.sum("total")).collect():  # the size of the codebooks
                totals.ravel()[place] = total
            sizes = totals[:, :, -1:]
            codebooks = np.where(sizes > 0, totals[:, :, :-1] // np.maximum(sizes, 1), codebooks)
        coded = stored(blocks.mapInArrow(codes_of(codebooks), coded_type))
    return coded.select("kept.*", "code", "error").union(uncoded), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components, in order and joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
