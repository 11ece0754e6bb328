"""Address rules and character models: plain calculations, held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from aurum.llm import url_filter

RULES = [("net", "/", False), ("example.net", "/en/", True), ("example.com", "/de/", False), ("org", "/fr/", True)]


def test_longest_rule_decides(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", True),
        "http://A.Example.NET/En/1?x#y": ("a.example.net", "/En/1", "net/", False),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "https://example.com/de/?q=1": ("example.com", "/de/", "example.com/de/", False),
        "x://y.org/fr/a://b.net/": ("y.org", "/fr/a://b.net/", "org/fr/", True),
        "http://b.net": ("b.net", "", None, None),
        "http://b.net?/en/": ("b.net", "", None, None),
        "b.net/en/": ("", "", None, None),
        "one\ntwo://c.net/\n": ("c.net", "/\n", "net/", False),
        "": ("", "", None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases] + [(None,)], "url string")
    host, path = url_filter.address_parts(df.url)
    found = df.select("url", host.alias("host"), path.alias("path"))
    found = found.select("*", url_filter.matching_rule(found.host, found.path, RULES).alias("r"))
    got = {r.url: (r.host, r.path, r.r and r.r.rule, r.r and r.r.allowed) for r in found.collect()}
    assert got == {**cases, None: ("", "", None, None)}


def test_probabilities_match_a_plain_model():
    texts = ["abc.de/12\n", "abd\n", "\n", "Aé?\n"]
    code, starts = url_filter._sequences(pa.array(texts))
    counts = np.bincount(code, minlength=url_filter.N**4)
    table = url_filter._log_probabilities(counts)
    assert np.allclose((2**table).reshape(-1, url_filter.N).sum(axis=1), 1)

    def symbols(text):
        return [int(url_filter._SYMBOL[b]) for b in text.encode()]

    seen = {}
    for text in texts:
        line = [0, 0, 0, *symbols(text)]
        for i in range(3, len(line)):
            for order in range(4):
                follow = seen.setdefault(tuple(line[i - order : i]), {})
                follow[line[i]] = follow.get(line[i], 0) + 1

    def chance(context, symbol):
        shorter = chance(context[1:], symbol) if context else 1 / url_filter.N
        follow = seen.get(context)
        if not follow:
            return shorter
        return (follow.get(symbol, 0) + len(follow) * shorter) / (sum(follow.values()) + len(follow))

    for text in ["abc\n", "b.1\n", "/\n"]:
        line = [0, 0, 0, *symbols(text)]
        expected = sum(math.log2(chance(tuple(line[i - 3 : i]), line[i])) for i in range(3, len(line))) / len(symbols(text))
        assert math.isclose(url_filter.mean_ratios(pa.array([text]), table)[0], expected)


def test_models_judge_unseen_addresses(spark):
    # Made-up addresses: blocked ones are about pills and casinos, allowed ones about books.
    rng = random.Random(4)
    good, bad = ["library", "novel", "reader", "poem", "essay"], ["pills", "casino", "jackpot", "cheap", "bonus"]

    def address(words, host):
        return f"http://{rng.choice(words)}-{rng.choice(words)}.{host}/{rng.choice(words)}/{rng.randrange(999)}"

    rows = [(i, address(good, "good.info"), "x") for i in range(300)] + [(i, address(bad, "bad.info"), "x") for i in range(300, 600)]
    rows += [(i, address(good, "info"), "x") for i in range(1000, 1100)] + [(i, address(bad, "info"), "x") for i in range(1100, 1200)]
    rows += [(1, rows[1][1], "x"), (2000, None, "x"), (None, "", "x"), (2001, "http://" + "casino" * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, [("good.info", "/", True), ("bad.info", "/", False)]).collect()
    assert len(found) == len(rows)
    verdict = {r.page_id: r.allowed for r in found}
    assert all(verdict[i] for i in range(300)) and not any(verdict[i] for i in range(300, 600))
    assert sum(verdict[i] == (i < 1100) for i in range(1000, 1200)) >= 195
    assert verdict[2000] and verdict[None] and not verdict[2001]


def test_without_rules_everything_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (2, None)], "page_id long, url string")
    for rules in ([], [("b", "/", False)]):
        found = {r.page_id: r.allowed for r in url_filter.judge_urls(pages, rules).collect()}
        assert found == {1: not rules, 2: True}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
