"""Operators on single texts, compared with plain versions of the same rules."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

from aurum.llm import jobs, language, licenses, packing, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline\n\n end", "ÄÖ ünï 日本 ½ x² 1,000.5", "it's we'll <|endoftext|> go", "word " * 3000]


def rows_of(spark, texts):
    """One row per text, with extra columns whose names operators use themselves."""
    rows = [(i, t, "x", 1.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, labels string, score double, fingerprint long")


def test_licence_phrases_match_a_plain_search(spark):
    texts = ODD_TEXTS + [
        "Released under the MIT License, under the-mit license!",
        "Apache License, Version 2.0 and CC BY-NC 4.0",
        "submit licensed commits",
        "SPDX-License-Identifier: GPL-3.0-only",
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(rows_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [
            (k, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert found[len(texts) - 2].labels == ""
    assert found[len(texts) - 1].labels == "gpl-3"


def test_contained_detections_of_lower_priority_are_suppressed():
    scan = licenses._standard_scanner().scan("licensed under the GNU Lesser General Public License version 3")
    assert [s["label"] for s in scan["spans"]] == ["lgpl-3"]
    assert len(licenses.signature_rules()) > 300


@pytest.mark.parametrize(
    "label, forms",
    {
        "mit": ["MIT License", "License: MIT", "Expat license", "https://opensource.org/license/mit"],
        "apache-2": ["Apache License 2.0", "Apache 2.0 license", "License: Apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"],
        "bsd-2-clause": ['BSD 2-Clause "Simplified" License', "BSD 2-Clause License", "https://opensource.org/licenses/BSD-2-Clause"],
        "bsd-3-clause": ['BSD 3-Clause "New" or "Revised" License', "BSD 3-Clause License", "https://opensource.org/licenses/BSD-3-Clause"],
        "gpl-2": ["GNU General Public License v2.0", "GPLv2", "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html"],
        "gpl-3": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0", "https://www.gnu.org/licenses/gpl-3.0.html"],
        "lgpl-2.1": ["GNU Lesser General Public License v2.1", "LGPLv2.1", "https://opensource.org/licenses/LGPL-2.1"],
        "lgpl-3": ["GNU Lesser General Public License v3.0", "LGPLv3", "https://www.gnu.org/licenses/lgpl-3.0.html"],
        "agpl-3": ["GNU Affero General Public License v3.0", "AGPLv3", "https://www.gnu.org/licenses/agpl-3.0.html"],
        "mpl-2": ["Mozilla Public License 2.0", "released under MPLv2", "https://www.mozilla.org/en-US/MPL/2.0/"],
        "epl-2": ["Eclipse Public License v2.0", "EPL-2.0 license", "https://www.eclipse.org/legal/epl-2.0/"],
        "cc-by": ["Creative Commons Attribution 4.0", "CC BY 4.0", "https://creativecommons.org/licenses/by/4.0/"],
        "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0", "https://creativecommons.org/licenses/by-sa/4.0"],
        "cc0-1": ["CC0 1.0 Universal", "CC0", "https://creativecommons.org/publicdomain/zero/1.0/"],
    }.items(),
)
def test_written_forms_of_common_licences(label, forms):
    found = {form: licenses._standard_scanner().scan(f"Notice. {form}")["labels"] for form in forms}
    assert found == dict.fromkeys(forms, label)


def test_token_counts_equal_the_library_and_come_from_the_cache(spark, tmp_path, monkeypatch):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs, cache = rows_of(spark, ODD_TEXTS + ODD_TEXTS), str(tmp_path / "cache")
    expected = {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)}
    first = {r.doc_id: r for r in token_counts.count_tokens(docs, path, cache).collect()}
    assert {i: r.n_tokens for i, r in first.items()} == expected
    assert first[6].n_bytes == len(ODD_TEXTS[6].encode())
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in ODD_TEXTS})  # copies are encoded once

    monkeypatch.setattr(token_counts, "token_counter", None)  # nothing may be encoded again
    again = token_counts.count_tokens(docs, path, cache)
    assert {r.doc_id: r.n_tokens for r in again.collect()} == expected
    assert spark.read.parquet(cache).count() == stored


def test_token_counts_of_an_empty_table(spark, tmp_path):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    assert token_counts.count_tokens(rows_of(spark, []), path, str(tmp_path / "c")).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    texts = ODD_TEXTS + ["lorem ipsum " * n for n in range(1, 120)]
    rows = packing.pack_sequences(rows_of(spark, texts), path).toPandas()
    model = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own)))
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert own.length.sum() == len(ids) and (own.length[1:] == 2048).all()
        assert own.ids_crc32.tolist() == [
            zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)
        ]
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= rows.length.sum() / 2048 * 1.02 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_is_kept(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 900, 400))[::-1]
    limits = packing.Capacities(tokens=1000, documents=3, attention=850_000, weights=(1.0, 0.5, 0.5))
    sequence, _ = packing.best_fit(lengths, limits, rule)
    for number in np.unique(sequence):
        own = lengths[sequence == number]
        assert own.sum() <= 1000 and len(own) <= 3 and (own**2).sum() <= 850_000


def test_languages_of_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, tables).join(truth, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(found) > 200
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([(1, "the cat sat", "en"), (2, None, "en"), (3, "x", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(labelled)
    found = {r.doc_id: r for r in language.identify_language(rows_of(spark, [None, "", "12 ½ +", "the hat"]), profiles).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_language(rows_of(spark, ["abc"]), {}).first().lang_pred == "und"


def test_toxicity_of_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    found = jobs.toxicity_scores(spark, tables).where("held_out").join(truth, "doc_id").toPandas()
    ranks = found.score.rank()
    bad = found.toxic == 1
    area = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    print("area under the curve", area, "accuracy", (found.predicted == found.toxic).mean())
    assert area > 0.9
    assert (found.predicted == found.toxic).mean() > 0.93


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    emission, transition = rng.normal(size=(toxicity.LEVELS, 2)), rng.normal(size=(2, 2))
    places, levels = np.array([1, 2, 5]), np.array([3, 1, 2])
    stream = np.zeros(6, dtype=int)
    stream[places] = levels
    total, toxic = 0.0, np.zeros(3)
    for code in range(2**6):
        tags = [code >> k & 1 for k in range(6)]
        weight = np.exp(transition[0, tags[0]] + sum(emission[v, t] for v, t in zip(stream, tags)))
        weight *= np.exp(sum(transition[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)[places]
    assert np.allclose(toxicity.marginals(places, levels, emission, transition), toxic / total)


def test_marginals_over_long_gaps():
    """Lexicon words 30 and 500 words apart, next to a forward and a backward pass over every word."""
    rng = np.random.default_rng(1)
    emission, transition = rng.normal(size=(toxicity.LEVELS, 2)), rng.normal(size=(2, 2)) + 3 * np.eye(2)
    places, levels = np.array([30, 31, 62, 563]), np.array([3, 1, 2, 4])
    stream = np.zeros(564, dtype=int)
    stream[places] = levels
    forward, backward = [np.exp(transition[0] + emission[stream[0]])], [np.ones(2)]
    for v in stream[1:]:
        state = forward[-1] @ np.exp(transition) * np.exp(emission[v])
        forward.append(state / state.sum())
    for v in stream[:0:-1]:
        state = np.exp(transition) @ (np.exp(emission[v]) * backward[-1])
        backward.append(state / state.sum())
    both = np.array(forward) * np.array(backward[::-1])
    assert np.allclose(toxicity.marginals(places, levels, emission, transition), (both[:, 1] / both.sum(axis=1))[places])


def test_toxicity_without_toxic_documents(spark):
    docs = rows_of(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(r.score < 0.1 for r in scores)


LICENCE_TEXTS = {
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice"
    ): "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so. THE SOFTWARE IS PROVIDED"
    ): "mit-0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd-2-clause",
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain "
        "the above copyright notice, this list of conditions and the following disclaimer. 2. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used"
    ): "bsd-3-clause",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."
    ): "isc",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted. THE SOFTWARE"
    ): "0bsd",
    "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions.": "apache-2",
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version."
    ): "gpl-3",
    "Please put me in cc by Monday": "",
    "licensed under CC BY": "cc-by",
    "CC BY 4.0": "cc-by",
    "a CC-BY licence": "cc-by",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
    "licensed under the MIT license or Apache-2.0 and BSD-3-Clause": "apache-2,bsd-3-clause,mit",
}


def test_licence_texts_and_expressions():
    scanner = licenses._standard_scanner()
    assert {text: scanner.scan(text)["labels"] for text in LICENCE_TEXTS} == LICENCE_TEXTS
