"""Operators on pairs and groups, compared with brute force over small rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aurum.llm import decontamination, embeddings, repeats, shared, simhash, warc


def groups_of(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    found = shared.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = groups_of({x for link in links for x in link}, links)
    by_root = collections.defaultdict(set)
    for r in found:
        by_root[r.root].add(expected[r.node])
    assert len(found) == len({r.node for r in found}) == len({x for a, b in links if a != b for x in (a, b)})
    assert all(len(v) == 1 for v in by_root.values())
    assert len(by_root) == len({expected[r.node] for r in found})


def test_repeated_strings_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared_parts = [noise(350), noise(199), noise(205), "x" * 450]
    rows = [
        (i, noise(rng.randint(0, 300)) + rng.choice(shared_parts)[rng.choice([0, 0, 3, 20]) :] + noise(rng.randint(0, 200)), "q")
        for i in range(60)
    ]
    rows += [(100, None, "q"), (101, "", "q"), (102, rows[0][1], "q"), (102, rows[0][1], "q"), (None, noise(500), "q")]
    rows += [(103, "y" * 1000, "q"), (104, noise(100) * 5, "q")]

    data = [(text or "").encode() for _, text, _ in rows]
    seen = collections.Counter(b[p : p + 200] for b in data for p in range(len(b) - 199))
    expected = []
    for (doc_id, _, _), b in zip(rows, data):
        cut = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                cut[p : p + 200] = b"\1" * 200
        kept = bytes(x for x, c in zip(b, cut) if not c)
        runs = sum(1 for k in range(len(cut)) if cut[k] and (k == 0 or not cut[k - 1]))
        expected.append((doc_id, len(b), sum(cut), runs, hashlib.sha256(kept).hexdigest()))

    docs = spark.createDataFrame(rows, "doc_id long, text string, gram string")
    for crowded in (repeats.CROWDED, 5):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        found = [tuple(r) for r in repeats.cut_repeats(docs).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_repeats_in_very_long_texts(spark):
    """Passages of a text over 300 KB that lie where it is handled in pieces, next to brute force over all its strings."""
    rng = np.random.default_rng(8)
    noise = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    passages = [noise(n) for n in (200, 260, 900, 199)]
    step = repeats.BUFFER // 2 - 200
    long = bytearray(noise(330_000))
    for at, passage in ((step - 100, passages[0]), (2 * step - 250, passages[1]), (20_000, passages[2]), (250_000, passages[2]), (99, passages[3])):
        long[at : at + len(passage)] = passage
    data = [bytes(long), passages[0] + noise(40), noise(10) + passages[1], passages[3] + b"!"]
    seen = collections.Counter(hashlib.md5(b[p : p + 200]).digest() for b in data for p in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(data):
        cut = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - 199):
            if seen[hashlib.md5(b[p : p + 200]).digest()] > 1:
                cut[p : p + 200] = True
        expected[i] = int(cut.sum())
    docs = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(data)], "doc_id long, text string")
    assert expected[0] >= 200 + 260 + 1800 and expected[3] == 0
    assert {r.doc_id: r.n_removed for r in repeats.cut_repeats(docs).collect()} == expected


def test_many_equal_rows_are_cut_whole(spark):
    text = "".join(random.Random(6).choices("abcdefgh ", k=1_500))
    docs = spark.range(5_000).select(F.lit(7).alias("doc_id"), F.lit(text).alias("text"))
    assert repeats.cut_repeats(docs).where("n_removed = 1500 and n_spans = 1").count() == 5_000


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "One two", "one TWO"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    ids = range(len(texts))
    links = [(i, j) for i in ids for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert len(links) > 100
    expected = groups_of(ids, links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for longest in (simhash.LONGEST_LIST, 2):
        monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
        found = simhash.simhash_groups(docs).collect()
        assert {r.doc_id: r.fingerprint % 2**64 for r in found} == dict(enumerate(prints))
        assert {r.doc_id: r.component_id for r in found} == expected
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_similar_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    rows = [(int(i), [float(x) for x in centres[i % 30] + rng.normal(size=12) * rng.choice([0.05, 0.3])]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(4)]
    rows += [(400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] * 12), (404, [None] + [1.0] * 11), (405, [1.0] * 3)]
    usable = {i: np.array(v, dtype=float) for i, v in rows if i < 400}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    expected = groups_of([i for i, _ in rows], links)
    degree = collections.Counter(x for link in links for x in link)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (embeddings.BLOCK, 25):
        monkeypatch.setattr(embeddings, "BLOCK", block)
        found = embeddings.similar_vectors(vectors).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(
            (i, degree[i], expected[i]) for i, _ in rows
        )
    assert embeddings.similar_vectors(vectors.limit(0)).count() == 0


def test_clustered_vectors_are_copied_to_few_cells(spark, monkeypatch):
    """Twice the clusters must not mean twice the copies of each vector."""
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    compared = []
    original = embeddings._block_links
    rows_seen = spark.sparkContext.accumulator(0)

    def counting(batches, threshold):
        def seen():
            for batch in batches:
                rows_seen.add(len(batch))
                yield batch

        return original(seen(), threshold)

    monkeypatch.setattr(embeddings, "_block_links", counting)
    rng = np.random.default_rng(8)
    for clusters in (8, 32):
        centres = np.eye(32)[:clusters]
        rows = [(i, (centres[i % clusters] + rng.normal(size=32) * 0.01).tolist()) for i in range(clusters * 40)]
        before = rows_seen.value
        found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
        assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 39, i % clusters) for i, _ in rows}
        compared.append((rows_seen.value - before) / len(rows))
    assert compared[1] < 2 * compared[0]


def test_archives_read_back_whole(spark, tmp_path):
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "<p>é</p>"] + [f"<html>{'page text ' * 20}{i % 90}</html>" for i in range(300)]
    urls = [None, "http://x/ä b"] + [f"http://x/{i}" for i in range(2, len(bodies))]
    pages = spark.createDataFrame([(i, u, b, "z") for i, (u, b) in enumerate(zip(urls, bodies))], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    last = {b or "": i for i, b in enumerate(bodies)}
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = last[body or ""]
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), digest)
        assert found[i].refers_to == (None if first == i else first)
        assert found[i].record_type == ("response" if first == i else "revisit")
        assert found[i].payload == (payload if first == i else None)
    archive = next(p for p in sorted((tmp_path / "a").glob("part-*")) if p.stat().st_size > 2000).read_bytes()
    assert int.from_bytes(archive[:4], "little") == warc.DICTIONARY_MAGIC
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark):
    # Questions made up for the test.
    item = "A train leaves Berlin at 9 and travels 120 km in 3 hours. How far does the train of Anna travel in 7 hours at the same speed?"
    other = "Which colour does litmus paper take when it touches a strong acid solution?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, other), (4, other)], "item_id long, text string")
    texts = {
        1: f"Some words before. {item} And after.",
        2: item.replace("120", "95").replace("Anna", "Peter").replace("Berlin", "Paris"),
        3: "A train leaves the station every hour and travels to the sea.",
        4: None,
        5: "",
        6: f"{other} {item}",
        7: item.replace("km", "miles"),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, words string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (6, 1), (6, 4), (7, 1)]
    assert {r.doc_id: r.reworded for r in found if r.item_id == 1} == {1: False, 2: True, 6: False, 7: True}
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def contaminated(spark, items, texts):
    """Pairs of place in ``texts`` and place in ``items``, with whether the copy is reworded."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_contamination(docs, benchmark).collect()}


def test_copies_with_another_long_word_are_found(spark):
    # Question made up for the test.
    item = (
        "A farmer has 12 watermelons and sells 5 of them at the market for 3 coins each. "
        "How much money does he get for the watermelons he sold?"
    )
    copy = item.replace("watermelons", "pumpkins")
    assert contaminated(spark, [item], [copy, "filler " * 200 + copy, "filler " * 200]) == {(0, 0): False, (1, 0): False}


def test_statements_are_no_copies_of_short_questions(spark):
    # Questions and statements made up for the test.
    items = ["What is the capital of France?", "What is the largest planet in the solar system?"]
    texts = [
        "Rome is the capital of Italy.",
        "Paris is the capital of France.",
        "Jupiter is the largest planet in the solar system.",
        f"Quiz: {items[0]} Paris.",
        f"Quiz: {items[1]} Jupiter.",
    ]
    assert contaminated(spark, items, texts) == {(3, 0): False, (4, 1): False}


def test_names_at_the_start_of_sentences_may_differ(spark):
    # Question made up for the test.
    item = (
        "Samantha buys 12 apples. Samantha eats 3 apples. Samantha gives Tom 4 apples. "
        "How many apples does Samantha have now?"
    )
    assert contaminated(spark, [item], [item.replace("Samantha", "Peter"), item]) == {(0, 0): True, (1, 0): False}


def test_items_without_spaces_and_short_items_are_found(spark):
    # Questions made up for the test.
    items = ["小明有12个苹果,他吃了3个,还剩几个苹果?", "เมืองหลวงของประเทศไทยคืออะไร", "Who wrote Hamlet?", "太阳系中最大的行星是什么?"]
    texts = [
        f"问题:{items[0]}答案是9。",
        items[0].replace("12", "15"),
        f"คำถาม {items[1]} ตอบ",
        "Tell me: who wrote Hamlet? Shakespeare.",
        "Who wrote Macbeth?",
        "太阳系中最大的行星是木星。",
    ]
    assert contaminated(spark, items, texts) == {(0, 0): False, (1, 0): True, (2, 1): False, (3, 2): False}


def test_vectors_without_id_link_like_others(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (None, [0.0, 1.0]), (7, [-1.0, 0.0]), (None, None)]
    found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 0, 0), (0, 1, 5), (5, 1, 5), (7, 0, 7)
    ]


def test_pages_without_id_are_archived(spark, tmp_path):
    rows = [(None, "http://x/1", "<p>a</p>"), (2, "http://x/2", "<p>a</p>"), (None, None, "<p>b</p>")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, r.record_type) for r in found) == [
        (0, 0, "response"), (0, 2, "revisit"), (2, 0, "response")
    ]


def test_equal_numbers_of_a_question_may_differ_in_its_copy(spark):
    # A question made up for the test, and copies of it with other numbers and names.
    item = "A farmer called Tom has 3 cows and 3 goats in a field behind the old house. How many animals does Tom have there?"
    copies = {
        1: item.replace("3 cows and 3", "4 cows and 6").replace("Tom", "Sam"),
        2: item.replace("called Tom", "called Sam").replace("does Tom", "does Bob"),
    }
    found = decontamination.find_contamination(
        spark.createDataFrame(list(copies.items()), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    )
    assert [(r.doc_id, r.reworded) for r in found.collect()] == [(1, True)]


def test_contamination_matches_brute_force(spark):
    """Whole and partial copies with other numbers, next to a count of shared windows over all pairs."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(400)]

    def text(n):
        return [str(rng.randrange(2, 99)) if rng.random() < 0.15 else rng.choice(words) for _ in range(n)]

    items = [text(rng.randint(24, 40)) for _ in range(25)]
    docs = []
    for _ in range(120):
        parts = text(rng.randint(0, 60))
        for item in rng.sample(items, rng.choice([0, 1, 1, 2])):
            start = rng.choice([0, 0, rng.randrange(len(item) // 2)])
            part = item[start : start + rng.randint(6, len(item))]
            parts += [str(rng.randrange(2, 99)) if w.isdigit() else w for w in part] + text(9)
        docs.append(parts)

    def windows(parts):
        kinds = ["#" if w.isdigit() else w for w in parts]
        return [tuple(kinds[i : i + 5]) for i in range(len(kinds) - 4)]

    expected = {}
    for d, doc in enumerate(docs):
        held = set(windows(doc))
        for i, item in enumerate(items):
            share = sum(w in held for w in windows(item)) / len(windows(item))
            if share >= 0.5:
                expected[d, i] = round(share, 9)
    found = decontamination.find_contamination(
        spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    )
    assert len(expected) > 40
    assert {(r.doc_id, r.item_id): round(r.share, 9) for r in found.collect()} == expected
