"""The corpus pipeline on a small corpus made up here."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
FOOTER = "Page {} of the daily report"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str | None]]:
    """Good and poor prose, copies, a benchmark passage, a shared footer and odd rows."""
    item = " ".join(prose(5000, 30))
    texts = {n: " ".join(prose(n, 80, 50_000)) for n in range(100)}
    texts |= {n: " ".join(w + "%%" for w in prose(n, 80)) for n in range(100, 130)}
    texts |= {n: texts[3] for n in range(200, 210)}
    texts[210] = texts[4].rsplit(" ", 1)[0] + " changed"
    texts[220] = " ".join(prose(220, 70, 50_000)) + " " + item
    texts |= {n: " ".join(prose(n, 70, 50_000)) + "\n" + FOOTER.format(n) for n in range(230, 238)}
    texts |= {240: " ".join(prose(240, 30_000, 50_000)), 241: "", 242: None}
    rows = [(n, t, None if n % 7 else "en", None, None if t is None else len(t)) for n, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(not 100 <= n < 130)) for n in range(130)] + [(None, 1), (5, None)]
    tables = {
        "documents": (rows, SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, texts


def test_every_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {*range(100), *range(230, 238), 240}
    assert clean <= set(got) <= clean | {241, 242}
    for number in clean:
        text = texts[number]
        assert got[number].text == (text.split("\n")[0] if number >= 230 and number < 238 else text)
        assert got[number].n_chars == len(got[number].text)
        assert got[number].n_tokens == len(np.frombuffer(got[number].tokens, np.uint32)) > 0


def test_stages_take_empty_tables_and_more_columns(spark, corpus):
    folder, _ = corpus
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    more = documents.where("doc_id < 10 or doc_id > 240")
    for name in ("score", "kept", "component_id", "n_lines", "item_id", "id"):
        more = more.withColumn(name, F.lit("own"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0
        result = stage(spark, more, folder)
        assert set(more.columns) <= set(result.columns)
        assert {r.kept for r in result.select("kept").collect()} == {"own"}
