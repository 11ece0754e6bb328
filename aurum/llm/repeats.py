"""Cut byte strings of a fixed length that occur more than once in a corpus.

The method refines buckets as a suffix-array construction does. Offsets start
in buckets of equal 8-byte grams. A bucket is refined by the bucket identifier
a gram width further on, and the refined identifiers are used again for the
next, doubled width: 8, 16, 32, then 64 bytes. Identifiers are hashes of the
two they come from, so every task refines its own texts without renumbering.

Sorting all offsets of a corpus would shuffle many times its size. Instead,
the strings that start near each other share one anchor: the offset with the
smallest 64-byte identifier inside them. Equal strings have equal anchors at
equal distances, so only anchors are sorted (about one for 60 bytes):

1. Anchors in a bucket of one are final: no string they stand for is repeated.
2. Anchors whose whole surroundings (all the strings they stand for) fall into
   one bucket are repeated as a whole.
3. What is left lies at the edges of repeated passages. Those surroundings are
   brought together by anchor and refined down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.shared import stored, texts

GRAM = 64
BUFFER = 1 << 18  # bytes handled at once; anchors keep their place in the low bits of their key
CROWDED = 20_000  # surroundings of one anchor that a task may hold at once


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of the bucket whose members lie in bucket ``a`` and, further on, in bucket ``b``."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += b
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def gram_buckets(data: bytes) -> np.ndarray:
    """Bucket identifier of the 64 bytes that start at every offset."""
    if len(data) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    ids = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).astype(np.uint64)
    for width in (8, 16, 32):
        ids = _mix(ids[:-width], ids[width:])
    return ids


def string_buckets(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifier of the ``length`` bytes (64 to 256) from each offset in ``at``."""
    if length <= 2 * GRAM:
        return _mix(grams[at], grams[at + length - GRAM])
    half = (length + 1) // 2
    front = _mix(grams[at], grams[at + half - GRAM])
    return _mix(front, _mix(grams[at + length - half], grams[at + length - GRAM]))


class Pieces:
    """Texts laid end to end in one buffer, long ones in overlapping pieces."""

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        self.row = np.array([row for row, _, _ in parts])
        self.offset = np.array([offset for _, offset, _ in parts])
        self.data = b"".join(data for _, _, data in parts)
        self.sizes = np.array([len(data) for _, _, data in parts])
        self.begin = np.cumsum(self.sizes) - self.sizes

    def anchors(self, length: int) -> dict[str, np.ndarray]:
        """One entry for each anchor: its buckets and the range of strings it stands for."""
        grams = gram_buckets(self.data)
        span = length - GRAM + 1
        total = len(self.data) - length + 1
        piece = np.repeat(np.arange(len(self.sizes)), self.sizes)[:total]
        place = np.arange(total)
        inside = place + length <= (self.begin + self.sizes)[piece]
        key = (grams & ~np.uint64(BUFFER - 1)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        key = np.minimum(key[:total], key[span - width : span - width + total])
        place, piece = place[inside], piece[inside]
        at = (key[inside] & np.uint64(BUFFER - 1)).astype(np.int64)
        edge = np.flatnonzero((np.diff(at) != 0) | (np.diff(piece) != 0)) + 1
        first, last = np.append(0, edge), np.append(edge, len(at)) - 1
        at, low, high, piece = at[first], place[first], place[last], piece[first]
        around = _mix(string_buckets(grams, low, length), string_buckets(grams, high, length))
        shape = (at - low) << 16 | (high - low)
        return {
            "row": self.row[piece],
            "gram": grams[at].view(np.int64),
            "around": _mix(around, shape.astype(np.uint64)).view(np.int64),
            "start": low - self.begin[piece] + self.offset[piece],
            "count": high - low + 1,
            "lead": at - low,
        }


def pieces_of(texts: list[bytes], length: int) -> Iterator[Pieces]:
    """Buffers that together hold every string of ``length`` bytes of ``texts`` once."""
    parts, size = [], 0
    for row, data in enumerate(texts):
        step = BUFFER // 2 - length
        for offset in range(0, len(data) - length + 1, step):
            part = data[offset : offset + step + length - 1]
            if size + len(part) > BUFFER:
                yield Pieces(parts)
                parts, size = [], 0
            parts.append((row, offset, part))
            size += len(part)
    if parts:
        yield Pieces(parts)


def _table(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


_ANCHOR_TYPE = "gram long, around long, doc_key long, places array<long>"


def _anchor_rows(keyed: DataFrame, length: int, only_grams: bool) -> DataFrame:
    """Anchors of all texts. Equal surroundings within one text are one row with all their places."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for pieces in pieces_of([unpack(t) for t in batch.column("packed").to_pylist()], length):
                found = pieces.anchors(length)
                if only_grams:
                    yield _table(dict(zip(("gram", "times"), np.unique(found["gram"], return_counts=True))))
                    continue
                row, gram, around = found["row"], found["gram"], found["around"]
                place = found["start"] << 16 | found["lead"] << 8 | found["count"]
                order = np.lexsort((place, around, gram, row))
                row, gram, around = row[order], gram[order], around[order]
                first = np.flatnonzero(_changes(row) | _changes(gram) | _changes(around))
                ends = pa.array(np.append(first, len(order)), pa.int32())
                places = pa.ListArray.from_arrays(ends, pa.array(place[order]))
                yield _table({"gram": gram[first], "around": around[first], "doc_key": keys[row[first]], "places": places})

    return keyed.mapInArrow(find, "gram long, times long" if only_grams else _ANCHOR_TYPE)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first one does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed as ``packed``."""
    others = [c for c in docs.columns if c != "text"]
    kinds = dict(docs.dtypes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array([press(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], names=[*others, "packed"])

    return docs.mapInArrow(pack, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "packed binary"]))


def _windows(batch: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, row and start of every string in the batch's surroundings."""
    around = batch.column("bytes").to_pylist()
    sizes = np.array([len(x) for x in around])
    grams = gram_buckets(b"".join(around))
    place = batch.column("place").to_numpy()
    count, lead, start = place & 0xFF, place >> 8 & 0xFF, place >> 16
    row = np.repeat(np.arange(len(around)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    strings = string_buckets(grams, (np.cumsum(sizes) - sizes)[row] + step, length)
    shape = (lead[row] - step).astype(np.uint64) + batch.column("gram").to_numpy()[row].view(np.uint64)
    return _mix(strings, shape), row, start[row] + step


def _runs(rows: np.ndarray, starts: np.ndarray, keys: np.ndarray, length: int) -> pa.RecordBatch:
    """Joined spans of strings that follow each other in one row."""
    if not len(rows):
        none = np.zeros(0, dtype=np.int64)
        return _table({"doc_key": none, "start": none, "stop": none})
    edge = np.flatnonzero((np.diff(rows) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.append(0, edge), np.append(edge, len(rows)) - 1
    return _table({"doc_key": keys[rows[first]], "start": starts[first], "stop": starts[last] + length})


SPAN_TYPE = "doc_key long, start long, stop long"


def _edge_spans(edges: DataFrame, length: int) -> DataFrame:
    """Refine surroundings that share an anchor's bucket down to their repeated strings."""
    crowded = stored(edges.groupBy("gram").count().where(F.col("count") > CROWDED))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by gram; a gram's rows are handled together."""
        held: list[pa.RecordBatch] = []

        def repeated(table: pa.Table) -> pa.RecordBatch:
            buckets, rows, starts = _windows(table, length)
            grams = table.column("gram").to_numpy()[rows]
            order = np.lexsort((buckets, grams))
            new = _changes(grams[order]) | _changes(buckets[order])
            again = np.zeros(len(order), dtype=bool)
            again[order] = ~(new & np.append(new[1:], True)[: len(new)])  # not alone in its bucket
            return _runs(rows[again], starts[again], table.column("doc_key").to_numpy(), length)

        for batch in batches:
            grams = batch.column("gram").to_numpy()
            if not len(grams):
                continue
            tail = int(np.flatnonzero(grams == grams[-1])[0])
            if tail or (held and held[-1].column("gram")[-1].as_py() != grams[0]):
                if not tail:
                    yield repeated(pa.Table.from_batches(held))
                    held = [batch]
                else:
                    yield repeated(pa.Table.from_batches([*held, batch.slice(0, tail)]))
                    held = [batch.slice(tail)]
            else:
                held.append(batch)
        if held:
            yield repeated(pa.Table.from_batches(held))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            buckets, rows, starts = _windows(table, length)
            keys = table.column("doc_key").to_numpy()[rows]
            gram = table.column("gram").to_numpy()[rows]
            yield _table({"gram": gram, "bucket": buckets.view(np.int64), "doc_key": keys, "start": starts})

    few = edges.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    single = edges.join(crowded, "gram", "left_semi").select("gram", "doc_key", "place", "bytes")
    single = stored(single.mapInArrow(spread, "gram long, bucket long, doc_key long, start long"))
    again = stored(single.groupBy("gram", "bucket").count().where("count > 1").drop("count"))
    many = single.join(again, ["gram", "bucket"], "left_semi").select(
        "doc_key", "start", (F.col("start") + length).alias("stop")
    )
    return few.select("gram", "doc_key", "place", "bytes").mapInArrow(refine, SPAN_TYPE).union(many)


def repeated_spans(keyed: DataFrame, length: int = 200) -> DataFrame:
    """Spans covered by repeated strings: stored ``keyed(doc_key, n_bytes, packed)`` to ``(doc_key, start, stop)``.

    Offsets count UTF-8 bytes. Spans may overlap. ``length`` is 128 to 256.
    """
    if not 2 * GRAM <= length <= 4 * GRAM:
        raise ValueError("length must be from 128 to 256 bytes")
    keyed = keyed.select("doc_key", "packed", "n_bytes").where(F.col("n_bytes") >= length)
    grams = _anchor_rows(keyed, length, True).groupBy("gram").agg(F.sum("times").alias("times"))
    shared = stored(grams.where("times > 1").select("gram"))
    anchors = stored(_anchor_rows(keyed, length, False).join(shared, "gram", "left_semi"))
    surroundings = stored(
        anchors.groupBy("gram", "around").agg(
            F.sum(F.size("places")).alias("copies"), F.min(F.struct("doc_key", F.get("places", F.lit(0)).alias("place"))).alias("first")
        )
    )
    whole = anchors.join(surroundings.where("copies > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    whole = whole.select("doc_key", F.explode("places").alias("place"))
    start, count = F.expr("place >> 16"), F.expr("place & 255")
    whole = whole.select("doc_key", start.alias("start"), (start + count + (length - 1)).alias("stop"))

    # Grams with a surrounding of their own: it, and one of each other kind, are compared string by string.
    mixed = stored(
        surroundings.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
        .where("kinds > 1 and least = 1").select("gram")
    )
    asked = surroundings.join(mixed, "gram", "left_semi").select("gram", "first.doc_key", "first.place")
    asked = asked.groupBy("doc_key").agg(F.collect_list(F.struct("gram", "place")).alias("asked"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            columns: dict[str, list] = {"gram": [], "doc_key": [], "place": [], "bytes": []}
            for key, packed, asks in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "packed", "asked"))):
                data = unpack(packed)
                for ask in asks:
                    start, count = ask["place"] >> 16, ask["place"] & 0xFF
                    columns["gram"].append(ask["gram"])
                    columns["doc_key"].append(key)
                    columns["place"].append(ask["place"])
                    columns["bytes"].append(data[start : start + count + length - 1])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield _table({name: pa.array(v, kind) for (name, v), kind in zip(columns.items(), kinds)})

    edges = keyed.join(asked, "doc_key").select("doc_key", "packed", "asked")
    edges = stored(edges.mapInArrow(extract, "gram long, doc_key long, place long, bytes binary"))
    return whole.union(_edge_spans(edges, length))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching spans."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_repeats(docs: DataFrame, length: int = 200, carry: tuple[str, ...] = (), with_text: bool = False) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    ``docs(doc_id, text)`` gives one row per row: ``doc_id``, the columns
    named in ``carry``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` (of the remaining bytes) and, if ``with_text``, ``kept``.
    All occurrences go, the first included. A string may repeat within one
    text and may overlap itself. Strings never cross texts. A NULL text counts
    as empty. A character that is cut in two is left out of ``kept``.

    Rows are numbered first, so equal rows are as independent as any others.
    """
    kinds = dict(docs.dtypes)
    whole = F.coalesce("text", F.lit(""))
    rows = texts(docs, "doc_id", *carry, whole.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"))
    keyed = stored(_packed(rows).withColumn("doc_key", F.monotonically_increasing_id()))
    spans = repeated_spans(keyed, length).groupBy("doc_key")
    spans = stored(spans.agg(F.collect_list(F.struct("start", "stop")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, cuts in zip(batch.column("packed").to_pylist(), batch.column("cuts").to_pylist()):
                data, runs = unpack(packed), _merged(cuts)
                stops = [0, *(stop for _, stop in runs)]
                kept = b"".join(data[a:b] for a, b in zip(stops, [*(start for start, _ in runs), len(data)]))
                text = kept.decode(errors="ignore") if with_text else None
                rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), text))
            found = [pa.array(column, kind) for column, kind in zip(zip(*rows), _CUT_KINDS)] if rows else []
            found = found or [pa.array([], kind) for kind in _CUT_KINDS]
            own = [batch.column(c) for c in ("doc_id", *carry)]
            names = ["doc_id", *carry, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([*own, *found], names=names)

    own = ", ".join(f"`{c}` {kinds[c]}" for c in ("doc_id", *carry))
    joined = keyed.join(spans, "doc_key", "left").select("doc_id", *carry, "packed", "cuts")
    result = joined.mapInArrow(
        cut, f"{own}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )
    return result if with_text else result.drop("kept")


_CUT_KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
