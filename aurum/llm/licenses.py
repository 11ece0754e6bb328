"""Find licence notices in texts with ordered signature rules.

A rule is a regular expression over the text's words, gated by a keyword: it
runs only on texts that hold the keyword. Rules are ordered by priority. A
detection that lies inside the span of a longer one with the same priority, or
of any with a higher one, is suppressed, so "licensed under the gnu lesser general public license" is
not also reported as the plain title it contains. Base signatures are phrases
whose every occurrence is counted and whose label always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from aurum.llm.shared import texts

# Phrases counted at every place, with the label each gives.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label | keywords, one of which starts a word in every match | words of the licence's name | words of its short identifier
LICENCES = r"""
mit | mit, expat | (?:mit|expat)(?: x11)? licen[cs]e | mit
mit-0 | mit | mit no attribution(?: licen[cs]e)? | mit 0
apache-2 | apache | apache(?: software)? licen[cs]e(?: version| ?v)? ?2(?: 0)? | apache 2 0
apache-1.1 | apache | apache(?: software)? licen[cs]e(?: version| ?v)? ?1 1 | apache 1 1
apache-1 | apache | apache(?: software)? licen[cs]e(?: version| ?v)? ?1 0 | apache 1 0
bsd-2-clause | bsd | (?:(?:simplified|2 clause|two clause|freebsd) bsd|bsd 2 clause simplified) licen[cs]e | bsd 2 clause
bsd-3-clause | bsd | (?:(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause new or revised) licen[cs]e | bsd 3 clause
bsd-4-clause | bsd | (?:(?:original|old|4 clause|four clause) bsd|bsd 4 clause original or old) licen[cs]e | bsd 4 clause
bsd | bsd | bsd(?: style)? licen[cs]e | bsd
0bsd | bsd, free public | (?:zero clause bsd|bsd zero clause|free public licen[cs]e 1 0 0)(?: licen[cs]e)? | 0bsd
isc | isc | isc licen[cs]e | isc
zlib | zlib | zlib(?: libpng)? licen[cs]e | zlib
libpng | libpng | libpng licen[cs]e(?: version 2)? | libpng(?: 2 0)?
gpl-2 | gpl | (?:gnu )?gpl(?: licen[cs]e)?(?: version| ?v)? ?2(?: 0)?(?: or later| only)? | gpl 2 0(?: only| or later)?
gpl-3 | gpl | (?:gnu )?gpl(?: licen[cs]e)?(?: version| ?v)? ?3(?: 0)?(?: or later| only)? | gpl 3 0(?: only| or later)?
gpl-2 | general public | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)? | gpl 2
gpl-3 | general public | gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)? | gpl 3
gpl-2 | general public | version 2(?: 0)? of the gnu general public licen[cs]e | gpl 2
gpl-3 | general public | version 3(?: 0)? of the gnu general public licen[cs]e | gpl 3
gpl | general public | gnu general public licen[cs]e | gpl
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?: version| ?v)? ?2 1(?: or later| only)? | lgpl 2 1(?: only| or later)?
lgpl-3 | lgpl | (?:gnu )?lgpl(?: version| ?v)? ?3(?: 0)?(?: or later| only)? | lgpl 3 0(?: only| or later)?
lgpl-2.1 | lesser general | gnu lesser general public licen[cs]e(?: either)?(?: version| v)? ?2 1 | lgpl 2 1
lgpl-3 | lesser general | gnu lesser general public licen[cs]e(?: either)?(?: version| v)? ?3(?: 0)? | lgpl 3
lgpl | lesser general | gnu lesser general public licen[cs]e | lgpl
lgpl-2 | library general | gnu library general public licen[cs]e(?: version 2(?: 0)?)? | lgpl 2 0
agpl-3 | affero | gnu affero general public licen[cs]e(?:(?: either)?(?: version| v)? ?3(?: 0)?)? | agpl 3 0(?: only| or later)?
agpl-3 | agpl | (?:gnu )?agpl(?: version| ?v)? ?3(?: 0)? | agpl 3
gfdl | free documentation | gnu free documentation licen[cs]e(?: version 1 [123])? | gfdl(?: 1 [123])?
mpl-2 | mozilla | mozilla public licen[cs]e(?: version| ?v)? ?2(?: 0)? | mpl 2 0
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: version| ?v)? ?1 1 | mpl 1 1
mpl | mozilla | mozilla public licen[cs]e | mpl
epl-2 | eclipse | eclipse public licen[cs]e(?: version| ?v)? ?2(?: 0)? | epl 2 0
epl-1 | eclipse | eclipse public licen[cs]e(?:(?: version| ?v)? ?1(?: 0)?)? | epl 1 0
edl-1 | eclipse | eclipse distribution licen[cs]e(?: version 1 0)? | edl 1 0
cddl-1 | common development | common development and distribution licen[cs]e(?: version 1 [01])? | cddl 1 [01]
cpl-1 | common public | common public licen[cs]e(?: version 1 0)? | cpl 1 0
eupl-1.2 | european union public | european union public licen[cs]e(?: version| v)?(?: 1 [12])? | eupl 1 [12]
artistic-2 | artistic | artistic licen[cs]e(?: version| ?v)? ?2(?: 0)? | artistic 2 0
artistic-1 | artistic | artistic licen[cs]e(?:(?: version| ?v)? ?1(?: 0)?)? | artistic 1 0
boost-1 | boost | boost software licen[cs]e(?: version 1(?: 0)?)? | bsl 1 0
busl-1.1 | business source | business source licen[cs]e(?: version)?(?: 1 1)? | busl 1 1
sspl-1 | server side public | server side public licen[cs]e(?: version)?(?: 1)? | sspl 1 0
elastic-2 | elastic | elastic licen[cs]e(?: version)?(?: 2 0)? | elastic 2 0
wtfpl | wtfpl | wtfpl(?: version 2)? | wtfpl
unlicense | unlicense | the unlicense | unlicense
postgresql | postgresql | postgresql licen[cs]e | postgresql
python-2 | python | python software foundation licen[cs]e(?: version 2)? | python 2 0
php-3 | php | php licen[cs]e(?: version)?(?: 3 01?)? | php 3 01?
ruby | ruby | ruby licen[cs]e | ruby
openssl | openssl | openssl licen[cs]e | openssl
ncsa | ncsa | university of illinois ncsa open source licen[cs]e | ncsa
ms-pl | microsoft | microsoft public licen[cs]e | ms pl
ms-rl | microsoft | microsoft reciprocal licen[cs]e | ms rl
upl-1 | universal permissive | universal permissive licen[cs]e(?: version| v)?(?: 1 0)? | upl 1 0
afl-3 | academic free | academic free licen[cs]e(?: version| v)?(?: 3 0)? | afl 3 0
osl-3 | open software | open software licen[cs]e(?: version| v)?(?: 3 0)? | osl 3 0
ofl-1.1 | sil open font | sil open font licen[cs]e(?: version)?(?: 1 1)? | ofl 1 1
w3c | w3c | w3c software(?: notice)?(?: and)? licen[cs]e | w3c
x11 | x11 | x11 licen[cs]e | x11
ecl-2 | educational community | educational community licen[cs]e(?: version)?(?: 2 0)? | ecl 2 0
mulan-2 | mulan | mulan permissive software licen[cs]e(?: version)?(?: 2)? | mulanpsl 2 0
vim | vim | vim licen[cs]e | vim
bittorrent-1.1 | bittorrent | bittorrent open source licen[cs]e(?: version)?(?: 1 1)? | bittorrent 1 1
cc0-1 | cc0 | cc0(?: 1 0)?(?: universal)? | cc0 1 0
cc0-1 | public domain dedication | creative commons(?: cc0)?(?: 1 0)?(?: universal)? public domain dedication | cc0
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])? | cc by nc nd [1-4] [05]
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])? | cc by nc sa [1-4] [05]
cc-by-nc | cc by | cc by nc(?: [1-4] [05])? | cc by nc [1-4] [05]
cc-by-nd | cc by | cc by nd(?: [1-4] [05])? | cc by nd [1-4] [05]
cc-by-sa | cc by | cc by sa(?: [1-4] [05])? | cc by sa [1-4] [05]
cc-by | cc by | cc by [1-4] [05] | cc by(?: [1-4] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s | creative commons by nc nd
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike | creative commons by nc sa
cc-by-nc | creative commons | creative commons attribution non ?commercial | creative commons by nc
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s | creative commons by nd
cc-by-sa | creative commons | creative commons attribution share ?alike | creative commons by sa
cc-by | creative commons | creative commons attribution | creative commons by
odbl-1 | open database | open database licen[cs]e(?: v1 0)? | odbl 1 0
odc-by-1 | open data commons | open data commons attribution licen[cs]e | odc by 1 0
pddl-1 | open data commons | open data commons public domain dedication(?: and)? licen[cs]e | pddl 1 0
cdla-permissive-2 | community data | community data licen[cs]e agreement permissive(?: version)?(?: 2 0)? | cdla permissive 2 0
openrail | openrail, open rail | (?:creativeml |bigscience )?open ?rail m? ?licen[cs]e | openrail
all-rights-reserved | all rights | copyright [^ ]+(?: [^ ]+){0,8} all rights reserved | all rights reserved
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain | public domain
proprietary | confidential | proprietary and confidential | proprietary
"""

# Addresses of licence texts: label | address
ADDRESSES = """
cc-by-nc-nd | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org licenses by nc
cc-by-nd | creativecommons org licenses by nd
cc-by-sa | creativecommons org licenses by sa
cc-by | creativecommons org licenses by
cc0-1 | creativecommons org publicdomain zero
apache-2 | apache org licenses license 2 0
mpl-2 | mozilla org (?:en us )?mpl 2 0
epl-2 | eclipse org legal epl (?:v20|2 0)
boost-1 | boost org license 1 0
"""

# Licence texts: label | words that start every match | pattern. A longer match hides those inside it.
TEXTS = r"""
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy
mit | permission is hereby granted | permission is hereby granted free of charge to any person
mit-0 | permission is hereby granted | permission is hereby granted free of charge to any person(?: [^ ]+){20,60}? furnished to do so the software is provided
x11 | permission is hereby granted | permission is hereby granted free of charge to any person(?: [^ ]+){60,200}? except as contained in this notice the name
ncsa | permission is hereby granted | permission is hereby granted free of charge to any person(?: [^ ]+){20,90}? redistributions of source code must retain
boost-1 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms(?: [^ ]+){30,160}? (?:neither the names? of|the names? of(?: [^ ]+){1,12}? may not be used to endorse)
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms(?: [^ ]+){30,160}? all advertising materials mentioning(?: [^ ]+){10,80}? neither the names? of
isc | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
postgresql | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
zlib | permission is granted | permission is granted to anyone to use this software for any purpose including commercial applications
apache-2 | terms and conditions for use | terms and conditions for use reproduction and distribution 1 definitions
apache-2 | subject to the terms | subject to the terms and conditions of this licen[cs]e each contributor hereby grants to you a perpetual
unlicense | this is free | this is free and unencumbered software released into the public domain
wtfpl | do what the | do what the fuck you want to public licen[cs]e
fsfap | copying and distribution | copying and distribution of this file with or without modification are permitted in any medium
gfdl | permission is granted | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
artistic-2 | everyone is permitted | everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document but changing it is not allowed preamble this licen[cs]e establishes the terms under which a given free software package
all-rights-reserved | no part of | no part of this (?:publication|book|work|document) may be reproduced
"""

# How a licence is cited: pattern, keyword (None: the licence's own; "id": its identifier's
# first word), priority and strength. {name} and {id} are the columns above, {short} is the identifier as people write it.
CITATIONS = (
    ("spdx license identifier {id}", "spdx license identifier", 4, 0.99),
    (
        "(?:licen[cs]ed|released|distributed|available|provided|published|offered|governed|covered|redistribute it)"
        "(?: [^ ]+){{0,4}}? (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}",
        None,
        3,
        0.95,
    ),
    ("(?:opensource org|spdx org|gnu org) licenses? (?:old licenses )?{id}", "org license", 2, 0.9),
    ("(?:licen[cs]ed|released|distributed|available) under (?:the )?{short}(?: licen[cs]e)?", "id", 2, 0.9),
    ("(?:{short} licen[cs]e|licen[cs]e {short})", "id", 1, 0.7),
    ("{name}", None, 1, 0.7),
)


@dataclass(frozen=True)
class Rule:
    """One signature: ``pattern`` runs on texts in which a word starts with one of ``keyword``, parted by commas."""

    label: str
    keyword: str
    pattern: str
    priority: int
    strength: float
    identifier: str = ""  # also a detection where "or" or "and" joins it to another one


def _short(identifier: str) -> str:
    """The identifier with its version also glued on, after a v, or without a final zero."""
    versioned = re.sub(r"^([a-z]+) (?=[0-9])", r"\1(?: version| ?v)? ?", identifier)
    return re.sub(r"(?<=[0-9]) 0(?=$|\(\?:)", "(?: 0)?", versioned)


def signature_rules() -> list[Rule]:
    """All rules, highest priority first, then in the order of the licence table."""
    rows = [[cell.strip() for cell in line.split(" | ")] for line in LICENCES.strip().splitlines()]
    rules = []
    for form, gate, priority, strength in CITATIONS:
        for label, keywords, name, identifier in rows:
            own = re.match("[a-z0-9]+", identifier).group() if gate == "id" else gate or keywords
            pattern = form.format(name=f"(?:{name})", id=identifier, short=_short(identifier))
            rules.append(Rule(label, own, pattern, priority, strength, identifier))
    for label, address in (line.split(" | ") for line in ADDRESSES.strip().splitlines()):
        rules.append(Rule(label, " ".join(address.split()[:2]), address, 2, 0.9))
    for label, keyword, pattern in (line.split(" | ") for line in TEXTS.strip().splitlines()):
        rules.append(Rule(label, keyword, pattern, 3, 0.95))
    return sorted(rules, key=lambda rule: -rule.priority)


def normal_words(text: str | None) -> str:
    """Lower-case ASCII words of ``text``, one space apart and around.

    A word is a run of ASCII digits and letters and of any non-ASCII character.
    """
    raw = (text or "").encode().lower().translate(_TO_SPACE)
    return f" {b' '.join(raw.split()).decode()} "


_TO_SPACE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class Scanner:
    """The compiled rules, base phrases and keyword automaton."""

    def __init__(self, rules: Iterable[Rule], base: dict[str, str]):
        self.base = [(f" {phrase} ", label) for phrase, label in base.items()]
        self.rules = [(r, re.compile(f"(?<= )(?:{r.pattern})(?= )")) for r in rules]
        self.gates = ahocorasick.Automaton()
        by_keyword: dict[str, list[int]] = {}
        for i, (rule, _) in enumerate(self.rules):
            for keyword in rule.keyword.split(", "):
                by_keyword.setdefault(keyword, []).append(i)
        for keyword, members in by_keyword.items():
            self.gates.add_word(f" {keyword}", (keyword, members))
        self.gates.make_automaton()
        first: dict[str, Rule] = {}
        for rule, _ in self.rules:
            if rule.identifier:
                first.setdefault(rule.identifier, rule)
        self.joined = [first[identifier] for identifier in sorted(first, key=len, reverse=True)]  # "mit 0" before "mit"
        names = "|".join(f"({re.sub(r'[(](?![?])', '(?:', rule.identifier)})" for rule in self.joined)
        self.join = re.compile(f" (?:or|and)(?: the)? (?:{names})(?= )") if names else None

    def detections(self, words: str) -> list[tuple[int, int, Rule]]:
        """Kept detections as (start, end, rule) in characters of ``words``."""
        open_rules = sorted({i for members in dict(v for _, v in self.gates.iter(words)).values() for i in members})
        found = [(m.start(), m.end(), rule) for rule, pattern in (self.rules[i] for i in open_rules) for m in pattern.finditer(words)]
        kept: list[tuple[int, int, Rule]] = []
        for start, end, rule in sorted(found, key=lambda d: (-d[2].priority, d[0] - d[1])):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        for _, end, _ in kept:  # grows while further licences are joined on
            more = self.join and self.join.match(words, end)
            if more and not any(a <= more.start(more.lastindex) and more.end() <= b for a, b, _ in kept):
                kept.append((more.start(more.lastindex), more.end(), self.joined[more.lastindex - 1]))
        return kept

    def base_places(self, words: str) -> list[tuple[int, str]]:
        """Every place of every base phrase as (character offset, label)."""
        found = []
        for phrase, label in self.base:
            at = words.find(phrase)
            while at >= 0:
                found.append((at, label))
                at = words.find(phrase, at + 1)
        return sorted(found)

    def scan(self, text: str | None) -> dict:
        words = normal_words(text)
        kept = self.detections(words)
        places = self.base_places(words)
        base = {label for _, label in places}
        doubt = 1.0
        for strength in [r.strength for _, _, r in kept] + [0.9] * len(places):
            doubt *= 1 - strength
        return {
            "n_words": words.count(" ") - 1 if words.strip() else 0,
            "n_base": len(places),
            "first_word": words.count(" ", 0, places[0][0]) if places else None,
            "last_word": words.count(" ", 0, places[-1][0]) if places else None,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {r.label for _, _, r in kept})),
            "score": 1 - doubt,
            "spans": [
                {"label": r.label, "word": words.count(" ", 0, a) - 1, "words": words.count(" ", a, b) + 1}
                for a, b, r in sorted(kept, key=lambda d: d[:2])
            ],
        }


@cache
def _standard_scanner() -> Scanner:
    return Scanner(signature_rules(), BASE_PHRASES)


SCAN_TYPE = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, word: long, words: long>>"
)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, base: dict[str, str] | None = None) -> DataFrame:
    """Licence labels of every text: ``docs(doc_id, text)`` to one row per row.

    ``spans`` holds each kept detection's label, first word (from 0) and word
    count. NULL and empty texts give zero words, empty labels and score 0.
    Repeated rows each give a row, and other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = rules is None and base is None
        scanner = _standard_scanner() if own else Scanner(rules or [], BASE_PHRASES if base is None else base)
        for batch in batches:
            found = [scanner.scan(text) for text in batch.column("text").to_pylist()]
            columns = {name: [row[name] for row in found] for name in _FIELDS}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(columns[n], type=t) for n, t in _FIELDS.items())],
                names=["doc_id", *_FIELDS],
            )

    return texts(docs, "doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {SCAN_TYPE}")


_FIELDS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
    "spans": pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64())])),
}
