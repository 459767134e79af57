"""Text operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import os
import random
import re
import time

import pyarrow as pa
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from smokesignal.llm import (
    benchmark_leaks,
    byte_pairs,
    license_notices,
    line_templates,
    near_copies,
    personal_data,
    quality,
    repeated_passages,
)
from smokesignal.llm.textbuffer import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, tokens string, kept string"


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary):x}" for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Empty, null, short, repeated, reworded and very long texts."""
    base = prose(1, 120)
    reworded = [base[:n] + [f"new{n}"] + base[n + 1 :] for n in (10, 50, 90)]
    return [
        None, "", " \n\t ", "one", "ONE", "two words", " ".join(base), " ".join(base).upper(),
        *map(" ".join, reworded), " ".join(prose(2, 60) + base[20:60] + prose(3, 30)),
        "na " * 70, " ".join(prose(4, 9000)), "Ünï códe 中文  don't we'LL \x1c 123",
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(n, t, "old", "old") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", "old", None)], SCHEMA)


def test_tokens_equal_the_reference_encoder_and_decode_back(spark, documents):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    codec = byte_pairs.BytePairCodec(ranks)
    encoder = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = byte_pairs.decode(byte_pairs.encode(documents, codec), codec).collect()
    assert len(rows) == documents.count()
    for row in rows:
        expected = encoder.encode_ordinary(row.text or "")
        assert bytes(row.tokens) == b"".join(t.to_bytes(4, "little") for t in expected)
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_pairs.encode(documents.limit(0), codec).count() == 0


def test_near_copies_equal_all_pairs(documents):
    rows = [r for r in documents.collect() if r.doc_id is not None]
    sets = {}
    for row in rows:
        words = WORD.findall((row.text or "").lower())
        count = max(1, len(words) - 2) if words else 0
        sets[row.doc_id] = {tuple(words[n : n + 3]) for n in range(count)}
    root = {n: n for n in sets}
    for _ in sets:
        for a, first in sets.items():
            for b, second in sets.items():
                if first and 100 * len(first & second) >= 85 * len(first | second):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_copies.near_copies(documents, shingle_words=3, similar=(85, 100)).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        if row.doc_id is not None:
            assert row.n_shingles == len(sets[row.doc_id])
            assert row.component_id == root[row.doc_id]
            assert row.kept == (row.doc_id == root[row.doc_id])
    assert near_copies.near_copies(documents.limit(0)).count() == 0


def test_repeated_passages_equal_a_scan_in_order(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        expected[number] = (len(words), len(gone), kept)
    got = repeated_passages.drop_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected
    assert repeated_passages.drop_repeated_passages(documents.limit(0)).count() == 0


def test_recurring_templates_go_and_copies_stay(spark):
    footer = "Page {} of the daily report"
    rows = [(n, " ".join(prose(n, 40)) + "\n" + footer.format(n) + "\n") for n in range(8)]
    copy = " ".join(prose(99, 30)) + "\n" + " ".join(prose(98, 30))
    rows += [(n, copy) for n in range(20, 30)] + [(40, None), (41, "")]
    rows += [(n, f"{n} {n + 1} {n * 7}\n{n / 8} total") for n in range(50, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents).collect()}
    assert len(got) == len(rows)
    for number, text in rows:
        if number >= 50:  # rows of numbers stay; the line "<number> total" recurs
            assert got[number].text == text.split("\n")[0]
        elif number < 8:
            assert got[number].text == text.split("\n")[0] + "\n" and got[number].n_dropped == 1
        else:
            assert got[number].text == text and got[number].n_dropped == 0


def test_many_copies_with_a_footer_do_not_keep_it(spark):
    footer = "\nAll pages of this site are free to read"
    rows = [(n, " ".join(prose(n, 40)) + footer) for n in range(10)]
    rows += [(n, " ".join(prose(99, 40)) + footer) for n in range(100, 140)]
    near = prose(98, 60)
    changed = [[*near[:n], "new", *near[n + 1 :]] for n in range(40)]
    rows += [(200 + n, " ".join(w[:30]) + "\n" + " ".join(w[30:])) for n, w in enumerate(changed)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for row in line_templates.drop_recurring_lines(documents).collect():
        assert row.n_dropped == (row.doc_id < 200)


def test_long_passage_in_short_documents_goes(spark):
    passage = " ".join(prose(97, 60))
    rows = [(n, " ".join(prose(n, 20)) + "\n" + passage) for n in range(6)]
    documents = spark.createDataFrame([*rows, (9, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents).collect()}
    assert got == {n: text.split("\n")[0] for n, text in rows} | {9: ""}


def test_sketches_leave_out_the_line_itself():
    own = ["a b c d e", "a b c d e", "f g h", "i", "k l"]
    texts = ["\n".join(own), "x y z", "", "\n".join(["other words here", *own[2:]])]
    lines = line_templates.Lines(*text_bytes(pa.array(texts)))
    got = lines.sketches()
    assert (got[0] == got[1]).all() and not (got[0] == got[2]).all()
    assert (got[0] == got[6]).all()  # both texts agree but for these lines


def test_personal_data_equals_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(5)
    parts = ["@", "a", ".", "1", "29", "+", "-", " ", "(", ")", "b.c", "x@y.z", "1.2.3.4", "\n", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        spans = personal_data.find_spans(text)
        for kind, pattern in patterns.items():
            found = [m for m in re.finditer(pattern, text)]
            if kind == "ip":
                found = [m for m in found if all(int(p) <= 255 for p in m[0].split("."))]
            if kind == "phone":
                found = [m for m in found if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [(s["start"], s["end"]) for s in spans if s["kind"] == kind] == [m.span() for m in found]


def test_checksums_and_context_of_personal_data(spark):
    # Published example numbers, not those of real accounts.
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112. IBAN GB82 WEST 1234 5698 7654 32"
    spans = personal_data.find_spans(text)
    assert [s["kind"] for s in spans] == ["card", "iban"]
    plain = personal_data.find_spans("x 4111111111111111")
    assert spans[0]["score"] > plain[0]["score"]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, text)], "doc_id long, text string")
    assert sorted(len(r.spans) for r in personal_data.add_spans(rows).collect()) == [0, 0, 2]


def test_account_numbers_end_where_their_country_says():
    # Published example numbers, not real accounts; XX is made up for the test.
    numbers = [
        "ES91 2100 0418 4502 0005 1332",
        "AT611904300234573201",
        "DE89 3704 0044 0532 0130 00",
        "NO93 8601 1117 947",
        "BE68 5390 0754 7034",
    ]
    made_up = next(n for k in range(98) if personal_data.mod97(n := f"XX{k:02}111122223333"))
    for after in ("", " BIC", " BIC CODE", " 12", ", x", " " + numbers[0]):
        for number in [*numbers, made_up]:
            text = f"to {number}{after}"
            spans = [s for s in personal_data.find_spans(text) if s["kind"] == "iban"]
            assert text[spans[0]["start"] : spans[0]["end"]] == number
            assert len(spans) == 1 + (after[1:] == numbers[0])
    assert not [s for s in personal_data.find_spans(numbers[1] + "7") if s["kind"] == "iban"]


def test_quality_separates_held_out_documents(spark):
    rows, labels = [], []
    for number in range(400):
        words = prose(number, 60)
        poor = number % 5 == 0
        rows.append((number, " ".join(w + "%%" for w in words) if poor else " ".join(words)))
        labels.append((number, int(not poor)))
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([*labels, (902, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labelled.where(~quality.held_out()))
    got = {r.doc_id: r.score for r in quality.add_scores(documents, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    right = [(got[n] >= 0.5) == bool(q) for n, q in labels]
    assert sum(right) >= 0.97 * len(right)
    alone = quality.fit_quality(documents, labelled.where("quality = 1"))
    assert all(r.score > 0.5 for r in quality.add_scores(documents, alone).collect())


def test_quality_is_fitted_on_every_pair(spark):
    draw = np.random.default_rng(3)
    features, label = draw.normal(size=(60, len(quality.FEATURES))), np.arange(60) % 3 > 0
    given = [(int(q), f.tolist()) for q, f in zip(label, features, strict=True)]
    rows = spark.createDataFrame(given, "quality int, features array<double>").repartition(4)
    model = quality.fit_preferences(rows)
    margins = model.margins(features)
    assert np.count_nonzero(margins < 0) == np.count_nonzero(~label)
    pairs = np.exp(margins[~label][:, None] - margins[label]).sum()
    loss, slope, _ = quality._pair_loss(rows, model, 0.0)
    assert np.isclose(loss, np.log(pairs))
    assert np.allclose(slope, -0.3 * model.weights, atol=0.05)


def test_license_notices_with_changes_and_repeats(spark):
    mit = license_notices.TEMPLATES["MIT"][1]
    changed = mit.replace("free of charge", "at no charge").upper()
    rows = [
        (1, " ".join(prose(1, 50)) + " " + changed + " " + " ".join(prose(2, 50))),
        (2, "All rights reserved. some text All Rights Reserved"),
        (3, "the license of the software is not stated"), (4, None), (5, ""),
    ]
    found = license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [
        (1, "MIT"), (2, "All rights reserved"), (2, "All rights reserved"),
    ]


def test_license_notices_name_the_license_and_version():
    finder = license_notices.NoticeFinder(license_notices.TEMPLATES, 0.8)
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the {} \
        as published by the Free Software Foundation; either version {} of the License, or (at your option) \
        any later version."
    for text, name in {
        "Released under the BSD License.": "BSD",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Mozilla Public License, v. 2.0": "MPL-2.0",
        "Released under the ISC License": "ISC",
        "Released under the Unlicense": "Unlicense",
        "Released under the Eclipse Public License 2.0": "EPL-2.0",
        "Licensed under the CC0 1.0": "CC0-1.0",
        gnu.format("GNU General Public License", 2): "GPL-2.0",
        gnu.format("GNU Lesser General Public License", 2.1): "LGPL-2.1",
        gnu.format("GNU Affero General Public License", 3): "AGPL-3.0",
    }.items():
        found = finder.find("Some words before. " + text + " And some after.")
        assert [(f["license"], f["coverage"]) for f in found] == [(name, 1.0)], text
    assert finder.find("Released under the Unknown License.") == []
    assert [f["license"] for f in finder.find("Licensed under GPLv3 or later.")] == ["GPL-3.0"]


def test_license_tags():
    finder = license_notices.NoticeFinder(license_notices.TEMPLATES, 0.8)
    for tag, names in {
        "Apache-2.0": ["Apache-2.0"],
        "GPL-2.0-or-later": ["GPL-2.0"],
        "(MIT OR Apache-2.0) AND BSD-3-Clause": ["MIT", "Apache-2.0", "BSD-3-Clause"],
        "GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"],
        "LGPL-2.1+": ["LGPL-2.1"],
        "EUPL-1.1.": ["EUPL-1.1"],
    }.items():
        text = f"// SPDX-License-Identifier: {tag}\nand other text"
        found = finder.find(text)
        assert [f["license"] for f in found] == names
        assert all(text[f["start"] : f["end"]].startswith(f["license"]) for f in found)
    assert finder.find("SPDX-License-Identifier: ") == []


def test_bsd_texts_are_told_apart():
    """The clauses decide, also where bullets or the holder's name differ."""
    finder = license_notices.NoticeFinder(license_notices.TEMPLATES, 0.8)
    for name in ("BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"):
        text = license_notices.TEMPLATES[name][0].replace("{", "").replace("}", "")
        changed = text.replace("1. ", "* ").replace("2. ", "* ").replace("copyright holder", "Made Up Inc")
        for version in (text, changed.upper()):
            found = finder.find(f"Copyright (c) 2020 someone\n{version}\nThis software is provided as is")
            assert [f["license"] for f in found] == [name]


def test_exact_notices_equal_a_plain_search():
    """Every template is planted whole; a search for equal runs of words finds the same."""
    finder = license_notices.NoticeFinder(license_notices.TEMPLATES, 0.8)
    templates = [(name, words) for name, words, _ in finder.templates]
    for number, (_, planted) in enumerate(templates):
        words = prose(number, 20) + planted + prose(number + 1, 20)
        runs = [
            (-len(t), n, name)
            for name, t in templates
            for n in range(len(words) - len(t) + 1)
            if words[n] == t[0] and words[n : n + len(t)] == t
        ]
        taken, expected = set(), []
        for size, start, name in sorted(runs):
            places = set(range(start, start - size))
            if not places & taken:
                taken |= places
                expected.append((start, name))
        found = finder.find(" ".join(words))
        assert [f["license"] for f in found] == [name for _, name in sorted(expected)], planted


def test_benchmark_items_are_found_exact_and_reworded(spark):
    items = [(n, " ".join(prose(1000 + n, 30))) for n in range(20)] + [(90, None), (91, "too short")]
    leak = items[3][1].split()
    leak[5], leak[12], leak[20] = "other", "words", "here"
    rows = [(n, " ".join(prose(n, 200, 100_000))) for n in range(30)]
    reworded = [f"other{n}" if n < 24 and n % 2 else w for n, w in enumerate(items[11][1].split())]
    rows += [(60, " ".join(reworded + prose(60, 200, 100_000)))]
    rows += [(61, " ".join(prose(61, 120, 100_000) + reworded + prose(62, 80, 100_000)))]
    rows += [
        (50, " ".join(prose(50, 70)) + " " + items[7][1] + " " + " ".join(prose(51, 70))),
        (51, " ".join(leak).upper()), (52, None), (53, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(50, 7), (51, 3), (60, 11), (61, 11)]
    assert benchmark_leaks.benchmark_leaks(documents, benchmark.limit(0)).count() == 0



def test_items_of_every_length_are_found(spark):
    """Exact copies equal a plain search; a long item is also found when it is reworded."""
    lengths = [1, 2, 7, 8, 20, 96, 150, 300, 700, 1500, 3000]
    items = {n: prose(500 + n, n, 1 << 20) for n in lengths}
    texts = [prose(900 + n, 400, 1 << 20) for n in range(60)]
    for place, n in enumerate(lengths):
        texts[place][37 * place % 300 : 0] = items[n]
        texts[place + 20] = items[n][: n // 3]
    texts[50][100:0] = [w if n % 5 else "other" for n, w in enumerate(items[1500])]
    rows = [(n, " ".join(words).upper()) for n, words in enumerate(texts)] + [(99, None), (98, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    table = [(n, "\t" + " ".join(words)) for n, words in items.items()] + [(5, None), (6, " ")]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    expected = {
        (doc, n)
        for doc, text in rows
        for n, words in items.items()
        if f" {' '.join(words)} ".upper() in f" {text or ''} "
    }
    assert len(expected) >= len(lengths)
    found = benchmark_leaks.benchmark_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected | {(50, 1500)})


def test_texts_of_very_many_lines_take_linear_time(spark):
    lines = [f"{n} {'common words' if n % 3 else 'other'} here" for n in range(200_000)]
    table = [(n, "\n".join([*lines[n::2], "the same footer of all"])) for n in range(2)]
    table += [(10 + n, " ".join(prose(n, 60)) + "\nthe same footer of all") for n in range(8)]
    documents = spark.createDataFrame(table, "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents).collect()}
    assert time.monotonic() - started < 60
    assert found[0].n_lines == 100_001 and found[10].n_dropped == 1
    assert not found[10].text.endswith("footer of all")


def test_windows_around_a_frequent_phrase_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_OCCURRENCES", 4)
    phrase = prose(7, 8)
    texts = [" ".join(prose(2000 + n, 30) + phrase + prose(4000 + n, 30)) for n in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = repeated_passages._minimizers(rows, 20)
    times = found.groupBy("minimizer").count().where("count > 1")
    shared = times.selectExpr("minimizer", "1 + floor(count / 4) as spread")
    per_row = found.join(shared, "minimizer").groupBy("id").agg(
        F.collect_set(F.struct("minimizer", "spread")).alias("shared")
    )
    stretches = repeated_passages._stretches(rows.join(per_row, "id"), 20)
    sizes = [r["count"] for r in stretches.groupBy("shard").count().collect()]
    assert sum(sizes) > 400 and max(sizes) < 0.05 * sum(sizes)
