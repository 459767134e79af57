"""License texts and notices in documents, found by patience alignment.

A template is aligned with a stretch of a document: words that occur once in
both are anchors, the longest run of anchors in the same order is kept, and
the gaps between them are aligned the same way.  The share of the template's
words that are aligned is its coverage.  The words that name the license and its
version must all be aligned, so a notice is never taken for that of another one.

Only stretches around a template's rarest words in the document are aligned,
so a long text costs no more than the license words it holds.

Edge cases: a null or empty text has no notices.  Letter case and punctuation
do not matter.  A notice that occurs twice gives two rows, as do repeated
documents.  Where templates overlap, the one with more aligned words wins.

Machine-readable tags (``SPDX-License-Identifier: MIT OR Apache-2.0``) state their
licenses exactly, so each identifier in them is read as it stands.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smokesignal.llm.textbuffer import text_slices

#: Names of licenses in short notices, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "ISC": ["ISC License", "ISC"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0", "MPL 2.0",
    ],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": [
        "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0",
        "Eclipse Public License, version 2.0", "EPL 2.0",
    ],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"],
    "Zlib": ["zlib License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "CDDL 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "EUPL 1.2", "EUPL, Version 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL 1.1"],
}
#: Name and versions of each GNU license, with the date in the title of its text.
_GNU = {
    "GPL": ("GNU General Public License", {"2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("GNU Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    "AGPL": ("GNU Affero General Public License", {"3": "19 November 2007"}),
}
_CREATIVE = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LEADS = (
    "Released under the {",
    "Released under {",
    "Licensed under the {",
    "Licensed under {",
    "{This work is licensed under the ",
    "under the terms of the {",
)
#: The conditions that BSD texts have in common.
_BSD_USE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_COPIES = (
    f"{_BSD_USE}: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "{Neither the name of} the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission."
)
_CREATIVE_LEADS = ("Licensed under {", "Licensed under a {", "{This work is licensed under a ")

#: License notices and texts, by SPDX identifier.  Words in braces name the license
#: and its version: they must all be there, one after the other.
TEMPLATES = {
    "MIT": [
        "Released under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ TERMS AND "
        "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "BSD": [_BSD_USE],
    "BSD-2-Clause": [_BSD_COPIES],
    "BSD-3-Clause": [f"{_BSD_COPIES} 3. {_BSD_NAMES}"],
    "BSD-4-Clause": [
        f"{_BSD_COPIES} 3. {{All advertising materials mentioning}} features or use of this software "
        f"must display the following acknowledgement: 4. {_BSD_NAMES}",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, {provided that} the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. Contributor means each individual or "
        "legal entity that creates, contributes to the creation of, or owns Covered Software.",
    ],
    "CC0-1.0": [
        "The person who associated a work with this deed has {dedicated the work to the public "
        "domain} by waiving all of his or her rights to the work worldwide under copyright law",
        "{CC0 1.0 Universal}",
    ],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain."],
    "All rights reserved": ["All rights reserved."],
}


def _add_named_notices() -> None:
    """Add the short notices, and those of license families, to the templates."""
    for short, (name, versions) in _GNU.items():
        for version, date in versions.items():
            full = version if "." in version else f"{version}.0"
            spdx = f"{short}-{full}"
            NAMES[spdx] = [f"{name}, version {version}", f"{name} v{version}", f"GNU {short} version {version}"]
            NAMES[spdx] += [f"{name} v{full}", f"{name} {full}", f"{short} {full}", f"{short}v{version}"]
            NAMES[spdx] += [f"{short} v{version}", f"{short} version {version}", f"{short} {version}"]
            TEMPLATES[spdx] = [
                f"This program is free software: you can redistribute it and/or modify it under the "
                f"terms of the {{{name}}} as published by the Free Software Foundation, either "
                f"{{version {version}}} of the License, or (at your option) any later version.",
                f"{{{name} Version {version}, {date}}}",
            ]
    for spdx, names in NAMES.items():
        notices = [f"{lead}{name}}}" for name in names for lead in _LEADS]
        TEMPLATES[spdx] = [*TEMPLATES.get(spdx, []), *notices]
    for short, name in _CREATIVE.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named = (f"CC {short} {version}", f"Creative Commons {name} {version}")
            notices = [f"{lead}{n}}}" for n in named for lead in _CREATIVE_LEADS]
            TEMPLATES[f"CC-{short}-{version}"] = notices


_add_named_notices()

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

#: A tag and its expression: identifiers joined by operators, perhaps in brackets.
_IDENTIFIER = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t]*([( \t]*{_IDENTIFIER}[) \t]*"
    rf"(?:\b(?:AND|OR|WITH)[( \t]+{_IDENTIFIER}[) \t]*)*)"
)
_TAGGED = re.compile(rf"(WITH[ \t(]+)?({_IDENTIFIER})")
_LATER = re.compile(r"(-only|-or-later|[+.-]+)$")

FOUND = "license string, coverage double, start int, end int"


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words of a text with their character span."""
    return [(m[0], *m.span()) for m in _WORD.finditer(text.lower() if text.isascii() else _lower(text))]


def _lower(text: str) -> str:
    """Lower-case without changing any character's place."""
    return "".join(c.lower() if c.isascii() else c for c in text)


def patience(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned word pairs ``(place in text, place in template)`` in order."""
    pairs: list[tuple[int, int]] = []
    open_parts = [(0, len(text), 0, len(template))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        anchors = _anchors(text, template, a, b, c, d)
        if anchors:
            pairs += anchors
            borders = [(a - 1, c - 1), *anchors, (b, d)]
            open_parts += [
                (p + 1, r, q + 1, s) for (p, q), (r, s) in zip(borders[:-1], borders[1:], strict=True)
            ]
    return sorted(pairs)


def _anchors(text, template, a, b, c, d) -> list[tuple[int, int]]:
    """The longest ordered run of words that occur once on both sides."""
    in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
    place = {w: n for n, w in enumerate(text[a:b], a) if in_text[w] == 1}
    unique = [
        (place[w], n) for n, w in enumerate(template[c:d], c) if in_template[w] == 1 and w in place
    ]
    tails: list[int] = []
    chain: list[tuple[int, int]] = []
    before: list[int] = []
    for number, (at, _) in enumerate(unique):
        length = bisect_left(tails, at)
        before.append(chain[length - 1][1] if length else -1)
        if length == len(tails):
            tails.append(at)
            chain.append((at, number))
        else:
            tails[length], chain[length] = at, (at, number)
    result, number = [], chain[-1][1] if chain else -1
    while number >= 0:
        result.append(unique[number])
        number = before[number]
    return result[::-1]


def _named(text: str) -> list[range]:
    """The places of the words in each pair of braces."""
    parts = re.split(r"[{}]", text)
    ends = list(accumulate(len(words_of(part)) for part in parts))
    return [range(ends[n - 1], ends[n]) for n in range(1, len(parts), 2)]


def tagged_licenses(text: str) -> list[dict]:
    """Licenses named in machine-readable tags, without exceptions and later-version marks."""
    return [
        {"license": _LATER.sub("", m[2]), "coverage": 1.0, "start": m.start(2), "end": m.end(2)}
        for tag in _TAG.finditer(text)
        for m in _TAGGED.finditer(text, tag.start(1), tag.end(1))
        if not m[1] and m[2] not in ("AND", "OR", "WITH")
    ]


class NoticeFinder:
    """Searches texts for all templates."""

    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        self.templates = [
            (name, [w for w, _, _ in words_of(text)], _named(text))
            for name, texts in templates.items()
            for text in texts
        ]
        self.known = frozenset(w for _, words, _ in self.templates for w in words)
        #: Templates by the words that a text must hold for them.
        self.groups: dict[frozenset[str], list] = {}
        for name, words, named in self.templates:
            needed = frozenset(words[n] for places in named for n in places)
            self.groups.setdefault(needed, []).append((name, words, named))

    def find(self, text: str) -> list[dict]:
        """Notices and tags by start, no two of them overlapping."""
        words = words_of(text)
        places: dict[str, list[int]] = {}
        for number, (word, _, _) in enumerate(words):
            if word in self.known:
                places.setdefault(word, []).append(number)
        found = []
        held_words = places.keys()
        possible = [t for needed, group in self.groups.items() if needed <= held_words for t in group]
        for name, template, named in possible:
            distinct = set(template)
            held = sorted((w for w in distinct if w in places), key=lambda w: (len(places[w]), w))
            allowed = len(distinct) - int(self.coverage * len(distinct))
            if len(held) < len(distinct) - allowed:
                continue
            # A notice with enough words holds at least one of these.
            starts = sorted({n for w in held[: allowed + 1] for n in places[w]})
            done = -1
            for number in starts:
                if number <= done:
                    continue
                low = max(0, number - len(template))
                part = [w for w, _, _ in words[low : number + len(template) + 1]]
                pairs = patience(part, template)
                at = {b: a for a, b in pairs}
                if len(pairs) >= self.coverage * len(template) and all(
                    at.get(n, -1) == at.get(r[0], -1) + n - r[0] >= 0 for r in named for n in r
                ):
                    first, done = low + pairs[0][0], low + pairs[-1][0]
                    if done - first <= 2 * len(template):
                        found.append((len(pairs), len(pairs) / len(template), name, first, done))
        taken: list[tuple[int, int]] = []
        result = tagged_licenses(text)
        for tag in result:
            taken.append(
                (
                    bisect_left(words, tag["start"], key=lambda w: w[1]),
                    bisect_left(words, tag["end"], key=lambda w: w[1]) - 1,
                )
            )
        for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                span = {"start": words[first][1], "end": words[last][2]}
                result.append({"license": name, "coverage": round(share, 4), **span})
        return sorted(result, key=lambda r: r["start"])


def license_notices(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: dict[str, list[str]] | None = None,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per notice: the document's id, license, coverage and character span."""
    rows = documents.select(doc_id, text)
    finder = NoticeFinder(templates or TEMPLATES, coverage)
    kind = rows.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            found = [finder.find(t) if t else [] for t in part.column(text).to_pylist()]
            owner = [n for n, notices in enumerate(found) for _ in notices]
            flat = [notice for notices in found for notice in notices]
            if flat:
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(doc_id).take(pa.array(owner)),
                        pa.array([f["license"] for f in flat]),
                        pa.array([f["coverage"] for f in flat]),
                        pa.array([f["start"] for f in flat], pa.int32()),
                        pa.array([f["end"] for f in flat], pa.int32()),
                    ],
                    names=[doc_id, "license", "coverage", "start", "end"],
                )

    return rows.mapInArrow(run, f"`{doc_id}` {kind}, {FOUND}")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
